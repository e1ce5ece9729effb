, ordered AS (
    SELECT patientId, genericName, fillDate, greatest(daysSupply, 0) AS d,
        row_number() OVER (PARTITION BY patientId, genericName ORDER BY fillDate, ndc9) AS i
    FROM dispense WHERE genericName IS NOT NULL
), walk AS (
    SELECT patientId, genericName, i, fillDate AS s, fillDate + CAST(d AS INTEGER) AS e, fillDate AS first_fill, d AS covered
    FROM ordered WHERE i = 1
    UNION ALL
    SELECT o.patientId, o.genericName, o.i, greatest(o.fillDate, w.e), greatest(o.fillDate, w.e) + CAST(o.d AS INTEGER), w.first_fill, w.covered + o.d
    FROM walk w JOIN ordered o ON o.patientId = w.patientId AND o.genericName = w.genericName AND o.i = w.i + 1
)
SELECT patientId, genericName, arg_max(e, i) AS supply_end, CAST(arg_max(e - first_fill - covered, i) AS BIGINT) AS uncovered_days
FROM walk GROUP BY ALL
