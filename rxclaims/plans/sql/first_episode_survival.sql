, fills AS (
    SELECT DISTINCT patientId, genericName, fillDate FROM dispense WHERE genericName IS NOT NULL
), breaks AS (
    SELECT *, fillDate - lag(fillDate) OVER (PARTITION BY patientId, genericName ORDER BY fillDate) > 180 AS later FROM fills
), first_episode AS (
    SELECT genericName, max(fillDate) - min(fillDate) AS day, max(fillDate) < (SELECT max(fillDate) - 180 FROM dispense) AS has_ended
    FROM breaks b
    WHERE NOT EXISTS (SELECT 1 FROM breaks c WHERE c.later AND c.patientId = b.patientId AND c.genericName = b.genericName AND c.fillDate <= b.fillDate)
    GROUP BY patientId, genericName
), steps AS (
    SELECT e.genericName, e.day, e.ended, count(*) AS at_risk
    FROM (SELECT genericName, day, count(*) AS ended FROM first_episode WHERE has_ended GROUP BY ALL) e
    JOIN first_episode f ON f.genericName = e.genericName AND f.day >= e.day
    GROUP BY ALL
)
SELECT genericName, day, at_risk, ended,
    product(1 - ended / CAST(at_risk AS DOUBLE)) OVER (PARTITION BY genericName ORDER BY day) AS persistence
FROM steps
