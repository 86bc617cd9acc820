WITH grid_bounds AS (SELECT min(data_dte) AS lo, max(data_dte) AS hi FROM enriched),
grid_monthly AS (SELECT fg_continent AS g, data_dte, coalesce(sum(total), 0) AS passengers FROM enriched
                 WHERE fg_continent IS NOT NULL AND data_dte IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT k.g, CAST(m.data_dte AS DATE) AS data_dte, coalesce(gm.passengers, 0) AS passengers
  FROM (SELECT DISTINCT g FROM grid_monthly) k
  CROSS JOIN (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS data_dte FROM grid_bounds) m
  LEFT JOIN grid_monthly gm ON gm.g = k.g AND gm.data_dte = CAST(m.data_dte AS DATE)
),
b_means AS (SELECT g, month(data_dte) AS month, avg(passengers) AS m FROM grid WHERE year(data_dte) BETWEEN 2015 AND 2019 GROUP BY ALL),
b AS (SELECT g, month, CASE WHEN avg(m) OVER (PARTITION BY g) <> 0 THEN m / avg(m) OVER (PARTITION BY g) END AS i FROM b_means),
a_means AS (SELECT g, month(data_dte) AS month, avg(passengers) AS m FROM grid WHERE year(data_dte) BETWEEN 2022 AND 2024 GROUP BY ALL),
a AS (SELECT g, month, CASE WHEN avg(m) OVER (PARTITION BY g) <> 0 THEN m / avg(m) OVER (PARTITION BY g) END AS i FROM a_means),
months AS (SELECT DISTINCT g, unnest(range(1, 13)) AS month FROM grid)
SELECT months.g AS fg_continent, CAST(months.month AS INTEGER) AS month, b.i AS index_before, a.i AS index_after,
       a.i - b.i AS shift
FROM months LEFT JOIN b ON b.g = months.g AND b.month = months.month
LEFT JOIN a ON a.g = months.g AND a.month = months.month
