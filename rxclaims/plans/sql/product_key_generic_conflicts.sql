SELECT ndc9, list_sort(list(DISTINCT genericName)) AS names, count(*) AS lines
FROM accepted WHERE genericName IS NOT NULL GROUP BY ndc9 HAVING count(DISTINCT genericName) >= 2
