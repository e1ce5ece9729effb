, months AS (
    SELECT CAST(date_trunc('month', fillDate) AS DATE) AS fill_month, CAST(date_trunc('month', received_at) AS DATE) AS received_month,
        count(*) AS lines, CAST(sum(daysSupply) AS BIGINT) AS days_supply
    FROM accepted GROUP BY ALL
)
SELECT m.fill_month, m.received_month, m.lines, m.days_supply,
    CAST(sum(p.lines) FILTER (WHERE p.received_month <= m.received_month) AS BIGINT) AS lines_to_date,
    CAST(sum(p.days_supply) FILTER (WHERE p.received_month <= m.received_month) AS BIGINT) AS days_to_date,
    CAST(sum(p.days_supply) FILTER (WHERE p.received_month <= m.received_month) AS DOUBLE) / nullif(sum(p.days_supply), 0) AS completeness
FROM months m JOIN months p ON p.fill_month = m.fill_month
GROUP BY m.fill_month, m.received_month, m.lines, m.days_supply
