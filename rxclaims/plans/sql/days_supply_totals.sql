SELECT patientId, genericName, cumDaysSupply, daysSupply FROM era
