-- Claim lines parsed and validated, then dispenses, written for DuckDB over
-- the pharmacy_claims view. Query files append their own final SELECT.
WITH RECURSIVE raw AS (
    SELECT * FROM pharmacy_claims
), flags AS (
    SELECT *,
        (mbr01_member_number IS NULL OR trim(mbr01_member_number) = '' OR mbr01_member_number IN ('NA', 'N/A', 'NULL')) AS m_member,
        (clm10_product_service_identification IS NULL OR trim(clm10_product_service_identification) = '' OR clm10_product_service_identification IN ('NA', 'N/A', 'NULL')) AS m_product,
        (clm14_decimal_quantity_dispensed IS NULL OR trim(clm14_decimal_quantity_dispensed) = '' OR clm14_decimal_quantity_dispensed IN ('NA', 'N/A', 'NULL')) AS m_qty,
        (clm15_days_supply IS NULL OR trim(clm15_days_supply) = '' OR clm15_days_supply IN ('NA', 'N/A', 'NULL')) AS m_days,
        (clm27_unit_dose_indicator IS NULL OR trim(clm27_unit_dose_indicator) = '' OR clm27_unit_dose_indicator IN ('NA', 'N/A', 'NULL')) AS m_unit,
        regexp_extract(trim(clm09_date_of_service), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$', ['y', 'm', 'd']) AS dparts,
        regexp_full_match(coalesce(trim(clm09_date_of_service), ''), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AS d_shape
    FROM raw
), parsed AS (
    SELECT *,
        CASE WHEN d_shape THEN try_cast(dparts.y || '-' || lpad(dparts.m, 2, '0') || '-' || lpad(dparts.d, 2, '0') AS DATE) END AS p_date,
        CASE WHEN regexp_full_match(coalesce(trim(clm14_decimal_quantity_dispensed), ''), '-?[0-9]+(\.[0-9]{1,3})?')
             THEN try_cast(trim(clm14_decimal_quantity_dispensed) AS DECIMAL(18,3)) END AS p_qty,
        CASE WHEN regexp_full_match(coalesce(trim(clm15_days_supply), ''), '-?[0-9]+')
             THEN try_cast(trim(clm15_days_supply) AS BIGINT) END AS p_days,
        CASE WHEN regexp_full_match(coalesce(trim(clm27_unit_dose_indicator), ''), '-?[0-9]+')
             THEN try_cast(trim(clm27_unit_dose_indicator) AS BIGINT) END AS p_unit
    FROM flags
), checked AS (
    SELECT *,
        list_filter([
            CASE WHEN m_member THEN 'missing_member' END,
            CASE WHEN m_product THEN 'missing_product' END,
            CASE WHEN p_date IS NULL THEN 'bad_date' END,
            CASE WHEN (NOT m_qty AND p_qty IS NULL) OR (NOT m_days AND p_days IS NULL) OR (NOT m_unit AND p_unit IS NULL) THEN 'bad_number' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM parsed
), accepted AS (
    SELECT
        claim_seq, source_file, received_at,
        mbr01_member_number AS memberNumber,
        clm10_product_service_identification AS productId,
        substr(clm10_product_service_identification, 1, 9) AS ndc9,
        p_date AS fillDate,
        CASE WHEN NOT (clm11_product_service_name IS NULL OR trim(clm11_product_service_name) = '' OR clm11_product_service_name IN ('NA', 'N/A', 'NULL')) THEN clm11_product_service_name END AS brandName,
        CASE WHEN NOT (clm12_product_service_generic_name IS NULL OR trim(clm12_product_service_generic_name) = '' OR clm12_product_service_generic_name IN ('NA', 'N/A', 'NULL')) THEN clm12_product_service_generic_name END AS genericName,
        coalesce(p_qty, 0) AS quantity,
        coalesce(p_days, 0) AS daysSupply,
        CASE WHEN NOT (drg14_strength IS NULL OR trim(drg14_strength) = '' OR drg14_strength IN ('NA', 'N/A', 'NULL')) THEN drg14_strength END AS dosageStrength,
        p_unit AS dosageUnit,
        CASE WHEN NOT (drg25_dosage_form IS NULL OR trim(drg25_dosage_form) = '' OR drg25_dosage_form IN ('NA', 'N/A', 'NULL')) THEN drg25_dosage_form END AS doseForm,
        CASE WHEN NOT (drg13_route_description IS NULL OR trim(drg13_route_description) = '' OR drg13_route_description IN ('NA', 'N/A', 'NULL')) THEN drg13_route_description END AS route
    FROM checked
    WHERE len(reasons) = 0
), dispense_member AS (
    SELECT
        memberNumber, ndc9, fillDate,
        arg_max(brandName, claim_seq) FILTER (WHERE brandName IS NOT NULL) AS brandName,
        arg_max(genericName, claim_seq) FILTER (WHERE genericName IS NOT NULL) AS genericName,
        CAST(sum(quantity) AS DOUBLE) AS quantity,
        CAST(sum(daysSupply) AS BIGINT) AS daysSupply,
        CASE WHEN sum(daysSupply) = 0 THEN 0.0 ELSE CAST(sum(quantity) AS DOUBLE) / CAST(sum(daysSupply) AS DOUBLE) END AS unitsPerDay,
        arg_max(coalesce(dosageStrength, '0'), claim_seq) AS dosageStrength,
        arg_max(dosageUnit, claim_seq) FILTER (WHERE dosageUnit IS NOT NULL) AS dosageUnit,
        arg_max(doseForm, claim_seq) FILTER (WHERE doseForm IS NOT NULL) AS doseForm,
        arg_max(route, claim_seq) FILTER (WHERE route IS NOT NULL) AS route,
        count(*) AS lines
    FROM accepted
    GROUP BY memberNumber, ndc9, fillDate
), dispense AS (
    SELECT
        substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-8' || substr(h, 14, 3) || '-8' || substr(h, 18, 3) || '-' || substr(h, 21, 12) AS patientId,
        d.*
    FROM (SELECT sha256('test:' || memberNumber) AS h, * FROM dispense_member) d
), era_ranked AS (
    SELECT *,
        max(fillDate) OVER (PARTITION BY patientId, genericName) AS lastFillDate,
        min(fillDate) OVER (PARTITION BY patientId, genericName) AS firstFillDate
    FROM dispense WHERE genericName IS NOT NULL
), era AS (
    SELECT
        patientId,
        arg_max(ndc9, (fillDate, ndc9)) AS ndc9,
        arg_max(brandName, (fillDate, ndc9, brandName)) FILTER (WHERE brandName IS NOT NULL) AS brandName,
        genericName,
        arg_max(quantity, (fillDate, ndc9, quantity)) AS quantity,
        arg_max(daysSupply, (fillDate, ndc9, daysSupply)) AS daysSupply,
        arg_max(unitsPerDay, (fillDate, ndc9, unitsPerDay)) AS unitsPerDay,
        arg_max(dosageStrength, (fillDate, ndc9, dosageStrength)) FILTER (WHERE dosageStrength IS NOT NULL) AS dosageStrength,
        arg_max(dosageUnit, (fillDate, ndc9, dosageUnit)) FILTER (WHERE dosageUnit IS NOT NULL) AS dosageUnit,
        arg_max(doseForm, (fillDate, ndc9, doseForm)) FILTER (WHERE doseForm IS NOT NULL) AS doseForm,
        arg_max(route, (fillDate, ndc9, route)) FILTER (WHERE route IS NOT NULL) AS route,
        min(fillDate) AS firstFillDate,
        max(fillDate) AS lastFillDate,
        CAST(sum(daysSupply) AS BIGINT) AS cumDaysSupply
    FROM dispense WHERE genericName IS NOT NULL
    GROUP BY patientId, genericName
)
