SELECT patientId, ndc9, fillDate,
    CAST(rank() OVER (PARTITION BY patientId ORDER BY ndc9 NULLS FIRST, fillDate NULLS FIRST) AS BIGINT) AS position
FROM mapped WHERE patientId IS NOT NULL
