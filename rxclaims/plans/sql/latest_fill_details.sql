SELECT patientId, genericName, ndc9, brandName, quantity, daysSupply, unitsPerDay, dosageStrength, dosageUnit, doseForm, route FROM era
