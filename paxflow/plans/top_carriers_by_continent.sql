SELECT fg_continent, CAST(rank AS INTEGER) AS rank, carrier, passengers FROM (
  SELECT *, row_number() OVER (PARTITION BY fg_continent ORDER BY passengers DESC, carrier) AS rank
  FROM (SELECT fg_continent, carrier, coalesce(sum(total), 0) AS passengers FROM enriched
        WHERE carrier IS NOT NULL AND fg_continent IS NOT NULL GROUP BY ALL) a) t
WHERE rank <= 10
