SELECT patientId, genericName, firstFillDate, lastFillDate, fills FROM era
