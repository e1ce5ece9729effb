SELECT claim_seq,
    CASE WHEN m_qty THEN CAST(0 AS DECIMAL(18,3)) ELSE p_qty END AS quantity,
    CASE WHEN m_days THEN 0 ELSE p_days END AS daysSupply,
    CASE WHEN (drg14_strength IS NULL OR trim(drg14_strength) = '' OR drg14_strength IN ('NA', 'N/A', 'NULL')) THEN '0' ELSE drg14_strength END AS dosageStrength,
    p_unit AS dosageUnit
FROM parsed
