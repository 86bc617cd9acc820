SELECT year, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated
FROM (SELECT *, count(*) AS n FROM route_months GROUP BY ALL) d
GROUP BY year
