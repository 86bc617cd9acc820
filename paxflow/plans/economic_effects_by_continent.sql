WITH cy AS (
  SELECT fg_continent, fg_iso_country_alpha3, year, sum(total) AS passengers, max(fg_gdp) AS gdp
  FROM enriched
  WHERE fg_continent IS NOT NULL AND fg_iso_country_alpha3 IS NOT NULL AND year IS NOT NULL
  GROUP BY ALL),
xy AS (SELECT fg_continent, ln(gdp) AS x, ln(passengers) AS y FROM cy WHERE passengers > 0 AND gdp > 0)
SELECT fg_continent, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN pow(corr(x, y), 2) END AS r2
FROM xy GROUP BY fg_continent
