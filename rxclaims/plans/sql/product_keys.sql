SELECT claim_seq, substr(clm10_product_service_identification, 1, 9) AS ndc9 FROM raw
