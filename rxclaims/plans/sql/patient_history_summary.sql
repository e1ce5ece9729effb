SELECT patientId, count(*) AS dispenses, count(DISTINCT genericName) AS generics, count(DISTINCT ndc9) AS products,
    min(fillDate) AS first_fill, max(fillDate) AS last_fill, CAST(sum(daysSupply) AS BIGINT) AS total_days
FROM dispense GROUP BY patientId
