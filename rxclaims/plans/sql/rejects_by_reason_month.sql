SELECT reason, CAST(date_trunc('month', received_at) AS DATE) AS received_month, count(*) AS lines
FROM (SELECT unnest(reasons) AS reason, received_at FROM checked WHERE len(reasons) > 0) GROUP BY ALL
