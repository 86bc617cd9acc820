WITH a AS (SELECT economy, series, year, avg(value) AS value FROM feed_values GROUP BY ALL),
n AS (SELECT *,
  last_value(value IGNORE NULLS) OVER (PARTITION BY economy, series ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
  last_value(value IGNORE NULLS) OVER (PARTITION BY economy, series ORDER BY year DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nv
  FROM a)
SELECT economy, series, year, coalesce(value, nv, pv) AS value FROM n
