, supplied AS (
    SELECT DISTINCT patientId, genericName, fillDate + CAST(unnest(range(daysSupply)) AS INTEGER) AS day
    FROM dispense WHERE genericName IS NOT NULL AND daysSupply > 0
), daily AS (
    SELECT patientId, count(*) AS peak_generics, day AS peak_date, list_sort(list(genericName)) AS generics
    FROM supplied GROUP BY patientId, day
)
SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY patientId ORDER BY peak_generics DESC, peak_date) = 1
