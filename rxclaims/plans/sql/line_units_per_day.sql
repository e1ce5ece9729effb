SELECT claim_seq,
    CASE WHEN d = 0 THEN 0.0 ELSE CAST(q AS DOUBLE) / CAST(d AS DOUBLE) END AS unitsPerDay
FROM (SELECT claim_seq, CASE WHEN m_qty THEN 0 ELSE p_qty END AS q, CASE WHEN m_days THEN 0 ELSE p_days END AS d FROM parsed)
