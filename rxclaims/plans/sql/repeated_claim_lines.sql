SELECT claim_seq, first_seq FROM (
    SELECT claim_seq, min(claim_seq) OVER (PARTITION BY mbr01_member_number, clm09_date_of_service, clm10_product_service_identification,
        clm11_product_service_name, clm12_product_service_generic_name, clm14_decimal_quantity_dispensed, clm15_days_supply,
        clm27_unit_dose_indicator, drg13_route_description, drg14_strength, drg25_dosage_form) AS first_seq
    FROM raw)
WHERE claim_seq > first_seq
