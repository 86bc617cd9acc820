SELECT year, count(*) AS rows,
  count_if(scheduled IS NOT NULL AND charter IS NOT NULL AND total IS NOT NULL) AS checked,
  count_if(scheduled + charter <> total) AS mismatched,
  CAST(coalesce(sum(abs(scheduled + charter - total)), 0) AS BIGINT) AS abs_diff
FROM clean WHERE year IS NOT NULL GROUP BY year
