SELECT genericName, count(DISTINCT patientId) AS patients, count(*) AS dispenses,
    CAST(sum(daysSupply) AS BIGINT) AS total_days, sum(quantity) AS total_quantity
FROM dispense WHERE genericName IS NOT NULL GROUP BY genericName
