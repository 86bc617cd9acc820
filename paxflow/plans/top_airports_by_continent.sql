SELECT role, fg_continent, CAST(rank AS INTEGER) AS rank, airport, passengers FROM (
  SELECT *, row_number() OVER (PARTITION BY role, fg_continent ORDER BY passengers DESC, airport) AS rank
  FROM (SELECT role, fg_continent, airport, coalesce(sum(total), 0) AS passengers FROM (SELECT 'usg' AS role, usg_apt AS airport, * FROM enriched UNION ALL SELECT 'fg', fg_apt, * FROM enriched) r
        WHERE airport IS NOT NULL AND fg_continent IS NOT NULL GROUP BY ALL) a) t
WHERE rank <= 10
