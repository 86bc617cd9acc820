SELECT series, year, count(DISTINCT economy) AS economies,
  count(DISTINCT CASE WHEN value IS NOT NULL THEN economy END) AS with_value,
  count(DISTINCT CASE WHEN value IS NOT NULL THEN economy END) / count(DISTINCT economy) AS share
FROM feed_values GROUP BY series, year
