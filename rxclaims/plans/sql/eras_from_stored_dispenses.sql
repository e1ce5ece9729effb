SELECT patientId, ndc9, brandName, genericName, quantity, daysSupply, unitsPerDay, dosageStrength, dosageUnit, doseForm, route, firstFillDate, lastFillDate, cumDaysSupply FROM era
