, ordered AS (
    SELECT patientId, genericName, fillDate, CAST(daysSupply AS INTEGER) AS d,
        row_number() OVER (PARTITION BY patientId, genericName ORDER BY fillDate, ndc9) AS i
    FROM dispense WHERE genericName IS NOT NULL AND daysSupply > 0
), walk AS (
    SELECT patientId, genericName, i, fillDate AS s, fillDate + d AS e FROM ordered WHERE i = 1
    UNION ALL
    SELECT o.patientId, o.genericName, o.i, greatest(o.fillDate, w.e), greatest(o.fillDate, w.e) + o.d
    FROM walk w JOIN ordered o ON o.patientId = w.patientId AND o.genericName = w.genericName AND o.i = w.i + 1
), years AS (
    SELECT patientId, genericName, min(fillDate) AS first_fill, unnest(range(year(min(fillDate)), year(max(fillDate)) + 1)) AS y
    FROM ordered GROUP BY patientId, genericName
), covered AS (
    SELECT y.patientId, y.genericName, y.y, make_date(y.y + 1, 1, 1) - greatest(y.first_fill, make_date(y.y, 1, 1)) AS period_days,
        sum(greatest(0, least(w.e, make_date(y.y + 1, 1, 1)) - greatest(w.s, make_date(y.y, 1, 1)))) AS covered_days
    FROM years y JOIN walk w ON w.patientId = y.patientId AND w.genericName = y.genericName
    GROUP BY y.patientId, y.genericName, y.y, y.first_fill
)
SELECT patientId, genericName, CAST(y AS INTEGER) AS year, CAST(period_days AS BIGINT) AS period_days,
    CAST(covered_days AS BIGINT) AS covered_days, CAST(covered_days AS DOUBLE) / period_days AS adherence
FROM covered
