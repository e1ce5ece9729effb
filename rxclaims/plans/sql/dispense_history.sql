, received AS (
    SELECT memberNumber, ndc9, fillDate, received_at,
        sum(sum(quantity)) OVER seen AS quantity_sum, sum(sum(daysSupply)) OVER seen AS days_sum
    FROM accepted GROUP BY memberNumber, ndc9, fillDate, received_at
    WINDOW seen AS (PARTITION BY memberNumber, ndc9, fillDate ORDER BY received_at)
), states AS (
    SELECT r.memberNumber, r.ndc9, r.fillDate, r.received_at, quantity_sum, days_sum,
        {'brandName': arg_max(brandName, claim_seq) FILTER (WHERE brandName IS NOT NULL),
         'genericName': arg_max(genericName, claim_seq) FILTER (WHERE genericName IS NOT NULL),
         'dosageStrength': arg_max(coalesce(dosageStrength, '0'), claim_seq),
         'dosageUnit': arg_max(dosageUnit, claim_seq) FILTER (WHERE dosageUnit IS NOT NULL),
         'doseForm': arg_max(doseForm, claim_seq) FILTER (WHERE doseForm IS NOT NULL),
         'route': arg_max(route, claim_seq) FILTER (WHERE route IS NOT NULL)} AS d
    FROM received r JOIN accepted a ON a.memberNumber = r.memberNumber AND a.ndc9 = r.ndc9 AND a.fillDate = r.fillDate AND a.received_at <= r.received_at
    GROUP BY ALL
), changes AS (
    SELECT * FROM states
    QUALIFY (quantity_sum, days_sum, d) IS DISTINCT FROM lag((quantity_sum, days_sum, d)) OVER (PARTITION BY memberNumber, ndc9, fillDate ORDER BY received_at)
)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-8' || substr(h, 14, 3) || '-8' || substr(h, 18, 3) || '-' || substr(h, 21, 12) AS patientId,
    ndc9, d.brandName, d.genericName, fillDate, CAST(quantity_sum AS DOUBLE) AS quantity, CAST(days_sum AS BIGINT) AS daysSupply,
    CASE WHEN days_sum = 0 THEN 0.0 ELSE CAST(quantity_sum AS DOUBLE) / CAST(days_sum AS DOUBLE) END AS unitsPerDay,
    d.dosageStrength, d.dosageUnit, d.doseForm, d.route,
    row_number() OVER one AS version, received_at AS valid_from, lead(received_at) OVER one AS valid_to
FROM (SELECT *, sha256('test:' || memberNumber) AS h FROM changes)
WINDOW one AS (PARTITION BY memberNumber, ndc9, fillDate ORDER BY received_at)
