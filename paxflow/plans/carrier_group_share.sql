SELECT year, carriergroup, passengers,
  CASE WHEN sum(passengers) OVER (PARTITION BY year) <> 0
       THEN passengers / sum(passengers) OVER (PARTITION BY year) END AS share
FROM (SELECT year, carriergroup, coalesce(sum(total), 0) AS passengers FROM clean
      WHERE year IS NOT NULL AND carriergroup IN ('Domestic', 'Foreign') GROUP BY ALL) a
