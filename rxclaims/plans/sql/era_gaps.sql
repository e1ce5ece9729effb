SELECT patientId, genericName, count(*) AS fill_dates, CAST(coalesce(max(gap), 0) AS BIGINT) AS max_gap_days, count(*) FILTER (WHERE gap > 180) AS long_gaps
FROM (
    SELECT patientId, genericName, fillDate, fillDate - lag(fillDate) OVER (PARTITION BY patientId, genericName ORDER BY fillDate) AS gap
    FROM (SELECT DISTINCT patientId, genericName, fillDate FROM dispense WHERE genericName IS NOT NULL))
GROUP BY ALL
