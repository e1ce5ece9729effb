SELECT claim_seq,
    substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-8' || substr(h, 14, 3) || '-8' || substr(h, 18, 3) || '-' || substr(h, 21, 12) AS patientId,
    ndc9, fillDate, brandName, genericName, quantity, daysSupply, dosageStrength, dosageUnit, doseForm, route
FROM (SELECT sha256('test:' || memberNumber) AS h, * FROM accepted)
