SELECT d.patientId, d.ndc9, d.fillDate, d.lines, l.codes
FROM dispense d JOIN (
    SELECT memberNumber, ndc9, fillDate, count(DISTINCT productId) AS codes FROM accepted GROUP BY ALL
) l USING (memberNumber, ndc9, fillDate)
WHERE d.lines >= 2
