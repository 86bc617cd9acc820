SELECT fg_continent, passengers,
  CASE WHEN sum(passengers) OVER () <> 0 THEN passengers / sum(passengers) OVER () END AS share,
  CAST(row_number() OVER (ORDER BY passengers DESC, fg_continent) AS INTEGER) AS rank
FROM (SELECT fg_continent, coalesce(sum(total), 0) AS passengers FROM enriched WHERE fg_continent IS NOT NULL GROUP BY 1) a
