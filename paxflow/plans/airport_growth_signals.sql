WITH f AS (SELECT year, usg_apt AS u, fg_apt AS g, total FROM clean WHERE year IS NOT NULL AND usg_apt IS NOT NULL AND fg_apt IS NOT NULL),
codes AS (SELECT u AS airport FROM f UNION SELECT g FROM f),
years AS (SELECT DISTINCT year FROM f UNION SELECT DISTINCT year + 1 FROM f),
passengers AS (
  SELECT c.airport, y.year, coalesce(t.n, 0) AS n FROM codes c CROSS JOIN years y LEFT JOIN (
    SELECT airport, year, sum(total) AS n FROM (SELECT u AS airport, year, total FROM f UNION ALL SELECT g, year, total FROM f WHERE g <> u) GROUP BY ALL) t
  ON t.airport = c.airport AND t.year = y.year
),
shared AS (SELECT a, b, year, sum(total) AS n FROM (SELECT u AS a, g AS b, year, total FROM f UNION ALL SELECT g, u, year, total FROM f)
           WHERE a <> b GROUP BY ALL),
outside AS (
  SELECT s.a, s.year, s.n, CASE WHEN p0.n - coalesce(s0.n, 0) <> 0 THEN (p1.n - s.n) / (p0.n - coalesce(s0.n, 0)) - 1 END AS growth
  FROM shared s JOIN passengers p1 ON p1.airport = s.b AND p1.year = s.year
  LEFT JOIN passengers p0 ON p0.airport = s.b AND p0.year = s.year - 1
  LEFT JOIN shared s0 ON s0.a = s.a AND s0.b = s.b AND s0.year = s.year - 1 WHERE s.n > 0
),
around AS (SELECT a AS airport, year, count(*) AS neighbours, sum(n * growth) / sum(n) FILTER (WHERE growth IS NOT NULL) AS neighbour_growth
           FROM outside GROUP BY ALL)
SELECT p.airport, p.year, CAST(p.n AS BIGINT) AS passengers, CASE WHEN b.n <> 0 THEN p.n / b.n - 1 END AS growth,
  coalesce(o.neighbours, 0) AS neighbours, o.neighbour_growth,
  CASE WHEN p.year < (SELECT max(year) FROM f) THEN coalesce(q.n, 0) / p.n - 1 END AS next_growth
FROM passengers p LEFT JOIN passengers b ON b.airport = p.airport AND b.year = p.year - 1
LEFT JOIN passengers q ON q.airport = p.airport AND q.year = p.year + 1
LEFT JOIN around o ON o.airport = p.airport AND o.year = p.year WHERE p.n > 0
