-- The stored dispense table mapped to the typed dispense schema, for DuckDB
-- over the dispense_records view. Query files append their own final SELECT.
WITH mapped AS (
    SELECT
        patientid AS patientId, ndc9, brandname AS brandName, genericname AS genericName,
        CASE WHEN regexp_full_match(filldate, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
             THEN try_cast(substr(filldate, 1, 10) AS DATE) END AS fillDate,
        quantity, dayssupply AS daysSupply, CAST(unitsperday AS DOUBLE) AS unitsPerDay,
        dosagestrength AS dosageStrength, dosageunit AS dosageUnit, doseform AS doseForm, route
    FROM dispense_records
), era_rows AS (
    SELECT *, (fillDate, ndc9 IS NOT NULL, coalesce(ndc9, '')) AS o
    FROM mapped WHERE patientId IS NOT NULL AND genericName IS NOT NULL AND fillDate IS NOT NULL
), era AS (
    SELECT
        patientId,
        arg_max(ndc9, (o, ndc9)) FILTER (WHERE ndc9 IS NOT NULL) AS ndc9,
        arg_max(brandName, (o, brandName)) FILTER (WHERE brandName IS NOT NULL) AS brandName,
        genericName,
        arg_max(quantity, (o, quantity)) FILTER (WHERE quantity IS NOT NULL) AS quantity,
        arg_max(daysSupply, (o, daysSupply)) FILTER (WHERE daysSupply IS NOT NULL) AS daysSupply,
        arg_max(unitsPerDay, (o, unitsPerDay)) FILTER (WHERE unitsPerDay IS NOT NULL) AS unitsPerDay,
        arg_max(dosageStrength, (o, dosageStrength)) FILTER (WHERE dosageStrength IS NOT NULL) AS dosageStrength,
        arg_max(dosageUnit, (o, dosageUnit)) FILTER (WHERE dosageUnit IS NOT NULL) AS dosageUnit,
        arg_max(doseForm, (o, doseForm)) FILTER (WHERE doseForm IS NOT NULL) AS doseForm,
        arg_max(route, (o, route)) FILTER (WHERE route IS NOT NULL) AS route,
        min(fillDate) AS firstFillDate,
        max(fillDate) AS lastFillDate,
        CAST(coalesce(sum(daysSupply), 0) AS BIGINT) AS cumDaysSupply,
        count(*) AS fills
    FROM era_rows
    GROUP BY patientId, genericName
)
