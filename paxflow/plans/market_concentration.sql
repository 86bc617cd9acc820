SELECT fg_continent, year, count_if(passengers > 0) AS carriers,
  CASE WHEN sum(passengers) <> 0 THEN max(passengers) / sum(passengers) END AS top_share,
  CASE WHEN sum(passengers) <> 0 THEN 10000 * sum(passengers::DOUBLE * passengers) / (sum(passengers)::DOUBLE * sum(passengers)) END AS hhi
FROM (SELECT fg_continent, year, carrier, coalesce(sum(total), 0) AS passengers FROM enriched
      WHERE fg_continent IS NOT NULL AND year IS NOT NULL AND carrier IS NOT NULL GROUP BY ALL) a
GROUP BY fg_continent, year
