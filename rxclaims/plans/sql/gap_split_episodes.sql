SELECT patientId, genericName, CAST(episode AS INTEGER) AS episode, min(fillDate) AS start_date, max(fillDate) AS end_date,
    count(*) AS dispenses, CAST(sum(daysSupply) AS BIGINT) AS days_supply
FROM (
    SELECT d.*, e.episode FROM dispense d JOIN (
        SELECT patientId, genericName, fillDate,
            sum(CASE WHEN gap IS NULL OR gap > 180 THEN 1 ELSE 0 END) OVER (PARTITION BY patientId, genericName ORDER BY fillDate ROWS UNBOUNDED PRECEDING) AS episode
        FROM (
            SELECT *, fillDate - lag(fillDate) OVER (PARTITION BY patientId, genericName ORDER BY fillDate) AS gap
            FROM (SELECT DISTINCT patientId, genericName, fillDate FROM dispense WHERE genericName IS NOT NULL))
    ) e USING (patientId, genericName, fillDate)
    WHERE d.genericName IS NOT NULL)
GROUP BY ALL
