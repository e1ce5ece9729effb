SELECT claim_seq,
    substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-8' || substr(h, 14, 3) || '-8' || substr(h, 18, 3) || '-' || substr(h, 21, 12) AS patientId,
    fillDate, CAST(received_at AS DATE) AS received_date, CAST(CAST(received_at AS DATE) - fillDate AS BIGINT) AS days_late, quantity < 0 AS reversal
FROM (SELECT sha256('test:' || memberNumber) AS h, * FROM accepted)
WHERE CAST(received_at AS DATE) - fillDate > 30
