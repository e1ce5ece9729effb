SELECT memberNumber AS member_number, ndc9, fillDate, sum(quantity) AS quantity, CAST(sum(daysSupply) AS BIGINT) AS daysSupply, count(*) AS lines
FROM accepted GROUP BY ALL
