, all_rows AS (
    SELECT *, (fillDate IS NOT NULL, coalesce(fillDate, DATE '0001-01-01'), ndc9 IS NOT NULL, coalesce(ndc9, '')) AS o FROM mapped
)
SELECT patientId,
    arg_max(ndc9, (o, ndc9)) FILTER (WHERE ndc9 IS NOT NULL) AS ndc9,
    arg_max(brandName, (o, brandName)) FILTER (WHERE brandName IS NOT NULL) AS brandName,
    genericName,
    arg_max(quantity, (o, quantity)) FILTER (WHERE quantity IS NOT NULL) AS quantity,
    arg_max(daysSupply, (o, daysSupply)) FILTER (WHERE daysSupply IS NOT NULL) AS daysSupply,
    arg_max(unitsPerDay, (o, unitsPerDay)) FILTER (WHERE unitsPerDay IS NOT NULL) AS unitsPerDay,
    arg_max(dosageStrength, (o, dosageStrength)) FILTER (WHERE dosageStrength IS NOT NULL) AS dosageStrength,
    arg_max(dosageUnit, (o, dosageUnit)) FILTER (WHERE dosageUnit IS NOT NULL) AS dosageUnit,
    arg_max(doseForm, (o, doseForm)) FILTER (WHERE doseForm IS NOT NULL) AS doseForm,
    arg_max([route], (o, route IS NOT NULL, coalesce(route, '')))[1] AS route,
    min(fillDate) AS firstFillDate, max(fillDate) AS lastFillDate, CAST(coalesce(sum(daysSupply), 0) AS BIGINT) AS cumDaysSupply
FROM all_rows GROUP BY patientId, genericName
