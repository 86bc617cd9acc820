WITH ry AS (SELECT usg_apt, fg_apt, carrier, year, coalesce(sum(total), 0) AS p FROM clean
            WHERE usg_apt IS NOT NULL AND fg_apt IS NOT NULL AND carrier IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
a AS (SELECT usg_apt, fg_apt, carrier, year FROM ry WHERE p > 0),
years AS (SELECT DISTINCT year FROM clean WHERE year IS NOT NULL),
first AS (SELECT min(year) AS y0 FROM years)
SELECT y.year,
  (SELECT count(*) FROM a WHERE a.year = y.year) AS active,
  CASE WHEN y.year <> (SELECT y0 FROM first) THEN (SELECT count(*) FROM a WHERE a.year = y.year AND NOT EXISTS (
     SELECT 1 FROM a b WHERE b.year = y.year - 1 AND b.usg_apt = a.usg_apt AND b.fg_apt = a.fg_apt AND b.carrier = a.carrier)) END AS new_routes,
  CASE WHEN y.year <> (SELECT y0 FROM first) THEN (SELECT count(*) FROM a b WHERE b.year = y.year - 1 AND NOT EXISTS (
     SELECT 1 FROM a WHERE a.year = y.year AND b.usg_apt = a.usg_apt AND b.fg_apt = a.fg_apt AND b.carrier = a.carrier)) END AS dropped_routes
FROM years y
