WITH grid_bounds AS (SELECT min(data_dte) AS lo, max(data_dte) AS hi FROM enriched),
grid_monthly AS (SELECT fg_continent AS g, data_dte, coalesce(sum(total), 0) AS passengers FROM enriched
                 WHERE fg_continent IS NOT NULL AND data_dte IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT k.g, CAST(m.data_dte AS DATE) AS data_dte, coalesce(gm.passengers, 0) AS passengers
  FROM (SELECT DISTINCT g FROM grid_monthly) k
  CROSS JOIN (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS data_dte FROM grid_bounds) m
  LEFT JOIN grid_monthly gm ON gm.g = k.g AND gm.data_dte = CAST(m.data_dte AS DATE)
),
y AS (SELECT g, CAST(year(data_dte) AS INTEGER) AS year, sum(passengers) AS passengers FROM grid GROUP BY ALL),
l AS (SELECT *, lag(passengers) OVER (PARTITION BY g ORDER BY year) AS prev_passengers FROM y)
SELECT g AS fg_continent, year, CAST(passengers AS BIGINT) AS passengers, CAST(prev_passengers AS BIGINT) AS prev_passengers,
  CAST(passengers - prev_passengers AS BIGINT) AS change,
  CASE WHEN prev_passengers <> 0 THEN (passengers - prev_passengers) / prev_passengers END AS pct_change,
  CASE WHEN year <= 2019 THEN 'to_2019' WHEN year = 2020 THEN '2020' ELSE 'from_2021' END AS era
FROM l
