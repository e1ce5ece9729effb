SELECT e.patientId, e.genericName, e.lastFillDate, count(*) AS tied, max(d.ndc9) AS winner_ndc9
FROM era e JOIN dispense d ON d.patientId = e.patientId AND d.genericName = e.genericName AND d.fillDate = e.lastFillDate
GROUP BY ALL HAVING count(*) >= 2
