WITH d AS (SELECT iata_code, count(*) AS airports, list_sort(list(ident)) AS idents FROM gateways
           WHERE iata_code IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
f AS (SELECT code, count(*) AS fact_rows FROM (SELECT 'usg' AS role, usg_apt AS code, year, total FROM clean UNION ALL SELECT 'fg', fg_apt, year, total FROM clean) r WHERE code IS NOT NULL GROUP BY code)
SELECT d.iata_code, d.airports, d.idents, coalesce(f.fact_rows, 0) AS fact_rows FROM d LEFT JOIN f ON f.code = d.iata_code
