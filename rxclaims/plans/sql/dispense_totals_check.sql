SELECT d.patientId, CAST(c.q AS DOUBLE) AS claim_quantity, CAST(d.q AS DOUBLE) AS dispense_quantity, CAST(c.n AS BIGINT) AS claim_days, CAST(d.n AS BIGINT) AS dispense_days
FROM (SELECT patientId, memberNumber, sum(CAST(quantity AS DECIMAL(28,3))) AS q, sum(daysSupply) AS n FROM dispense GROUP BY ALL) d
JOIN (SELECT memberNumber, sum(quantity) AS q, sum(daysSupply) AS n FROM accepted GROUP BY ALL) c USING (memberNumber)
