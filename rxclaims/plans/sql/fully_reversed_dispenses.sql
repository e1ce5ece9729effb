SELECT d.patientId, d.ndc9, d.fillDate, d.lines, l.reversal_lines
FROM dispense d JOIN (
    SELECT memberNumber, ndc9, fillDate, count(*) FILTER (WHERE quantity < 0) AS reversal_lines FROM accepted GROUP BY ALL
) l USING (memberNumber, ndc9, fillDate)
WHERE d.quantity = 0 AND d.daysSupply = 0
