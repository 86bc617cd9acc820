WITH top AS (SELECT role, CAST(rank AS INTEGER) AS rank, airport, passengers FROM (
  SELECT role, airport, passengers,
         row_number() OVER (PARTITION BY role ORDER BY passengers DESC, airport) AS rank
  FROM (SELECT role, airport, coalesce(sum(total), 0) AS passengers FROM (SELECT 'usg' AS role, usg_apt AS airport, * FROM enriched UNION ALL SELECT 'fg', fg_apt, * FROM enriched) r
        WHERE airport IS NOT NULL GROUP BY role, airport) a) t
WHERE rank <= 10)
SELECT r.role, r.airport, r.year, coalesce(sum(total), 0) AS passengers FROM (SELECT 'usg' AS role, usg_apt AS airport, * FROM enriched UNION ALL SELECT 'fg', fg_apt, * FROM enriched) r
JOIN top t ON r.role = t.role AND r.airport = t.airport
GROUP BY r.role, r.airport, r.year
