SELECT CAST(date_trunc('month', fillDate) AS DATE) AS month, count(*) AS dispenses,
    count(DISTINCT patientId) AS patients, CAST(sum(daysSupply) AS BIGINT) AS total_days
FROM dispense GROUP BY ALL
