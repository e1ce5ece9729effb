SELECT patientId, genericName, ndc9, fillDate,
    CAST(rank() OVER (PARTITION BY patientId, genericName ORDER BY fillDate, ndc9 NULLS FIRST) AS BIGINT) AS position
FROM era_rows
