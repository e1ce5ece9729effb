, taken AS (
    SELECT patientId, genericName, fillDate, fillDate + CAST(daysSupply AS INTEGER) AS after
    FROM dispense WHERE genericName IS NOT NULL AND daysSupply > 0
), takers AS (
    SELECT genericName, count(DISTINCT patientId) AS patients FROM taken GROUP BY genericName
), pairs AS (
    SELECT a.genericName AS generic_a, b.genericName AS generic_b, count(DISTINCT a.patientId) AS patients
    FROM taken a JOIN taken b ON a.patientId = b.patientId AND a.genericName < b.genericName AND a.fillDate < b.after AND b.fillDate < a.after
    GROUP BY ALL
)
SELECT generic_a, generic_b, p.patients, a.patients AS patients_a, b.patients AS patients_b,
    p.patients * (SELECT count(DISTINCT patientId) FROM taken) / CAST(a.patients * b.patients AS DOUBLE) AS lift
FROM pairs p JOIN takers a ON a.genericName = generic_a JOIN takers b ON b.genericName = generic_b
