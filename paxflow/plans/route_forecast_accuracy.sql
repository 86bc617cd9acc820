WITH m AS (SELECT usg_apt, fg_apt, data_dte, coalesce(sum(total), 0) AS passengers FROM clean
           WHERE usg_apt IS NOT NULL AND fg_apt IS NOT NULL AND data_dte IS NOT NULL GROUP BY ALL),
s AS (SELECT usg_apt, fg_apt, min(data_dte) AS lo, max(data_dte) AS hi FROM m GROUP BY ALL),
g AS (SELECT usg_apt, fg_apt, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS data_dte FROM s),
series AS (SELECT usg_apt, fg_apt, year(data_dte) AS x, month(data_dte) AS cal, CAST(coalesce(passengers, 0) AS DOUBLE) AS y
           FROM g LEFT JOIN m USING (usg_apt, fg_apt, data_dte)),
forecasts AS (
  SELECT t.x AS test_year, t.y AS actual, max(CASE WHEN e.x = t.x - 1 THEN e.y END) AS last_year,
    CASE WHEN count(*) >= 2 THEN avg(e.y) + regr_slope(e.y, e.x) * (t.x - avg(e.x)) END AS trend
  FROM series t JOIN series e ON e.usg_apt = t.usg_apt AND e.fg_apt = t.fg_apt AND e.cal = t.cal AND e.x < t.x
  WHERE t.x BETWEEN 2010 AND 2019 GROUP BY t.usg_apt, t.fg_apt, t.cal, t.x, t.y
),
errors AS (
  SELECT test_year, 'trend' AS method, actual, trend - actual AS error FROM forecasts WHERE trend IS NOT NULL AND last_year IS NOT NULL
  UNION ALL
  SELECT test_year, 'last_year', actual, last_year - actual FROM forecasts WHERE trend IS NOT NULL AND last_year IS NOT NULL
)
SELECT CAST(test_year AS INTEGER) AS test_year, method, count(*) AS months, avg(error) AS bias, avg(abs(error)) AS mae,
  sqrt(avg(error * error)) AS rmse, CASE WHEN sum(actual) <> 0 THEN sum(abs(error)) / sum(actual) END AS wape
FROM errors GROUP BY test_year, method
