SELECT clm10_product_service_identification AS code,
    CASE WHEN regexp_full_match(clm10_product_service_identification, '[0-9]+') AND length(clm10_product_service_identification) < 11 THEN 'short'
         WHEN regexp_full_match(clm10_product_service_identification, '[0-9]+') AND length(clm10_product_service_identification) > 11 THEN 'long'
         ELSE 'other' END AS kind,
    count(*) AS lines
FROM flags WHERE NOT m_product AND NOT regexp_full_match(clm10_product_service_identification, '[0-9]{11}')
GROUP BY ALL
