SELECT patientId, ndc9, brandName, genericName, fillDate, quantity, daysSupply, unitsPerDay, dosageStrength, dosageUnit, doseForm, route FROM dispense
