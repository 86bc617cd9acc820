SELECT year,
  count(DISTINCT CASE WHEN usg_apt IS NOT NULL AND fg_apt IS NOT NULL AND carrier IS NOT NULL THEN (usg_apt, fg_apt, carrier) END) AS routes,
  count(DISTINCT usg_apt) AS usg_airports, count(DISTINCT fg_apt) AS fg_airports, count(DISTINCT carrier) AS carriers
FROM clean WHERE year IS NOT NULL GROUP BY year
