SELECT memberNumber AS member_number, ndc9, fillDate,
    arg_max(brandName, claim_seq) FILTER (WHERE brandName IS NOT NULL) AS brandName,
    arg_max(genericName, claim_seq) FILTER (WHERE genericName IS NOT NULL) AS genericName,
    arg_max(dosageStrength, claim_seq) FILTER (WHERE dosageStrength IS NOT NULL) AS dosageStrength,
    arg_max(dosageUnit, claim_seq) FILTER (WHERE dosageUnit IS NOT NULL) AS dosageUnit,
    arg_max(doseForm, claim_seq) FILTER (WHERE doseForm IS NOT NULL) AS doseForm,
    arg_max(route, claim_seq) FILTER (WHERE route IS NOT NULL) AS route
FROM accepted GROUP BY memberNumber, ndc9, fillDate
