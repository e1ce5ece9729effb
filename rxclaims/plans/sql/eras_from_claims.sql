SELECT * FROM era
