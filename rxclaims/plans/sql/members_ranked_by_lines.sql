SELECT * FROM (
    SELECT memberNumber AS member_number, count(*) AS lines,
        CAST(row_number() OVER (ORDER BY count(*) DESC, memberNumber ASC) AS INTEGER) AS rank
    FROM accepted GROUP BY memberNumber
) WHERE rank <= 100
