SELECT folded, variant, lines FROM (
    SELECT folded, variant, lines, count(*) OVER (PARTITION BY folded) AS n FROM (
        SELECT regexp_replace(trim(upper(genericName)), ' {2,}', ' ', 'g') AS folded, genericName AS variant, count(*) AS lines
        FROM accepted WHERE genericName IS NOT NULL GROUP BY ALL))
WHERE n >= 2
