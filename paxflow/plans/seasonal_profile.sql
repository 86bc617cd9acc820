WITH grid_bounds AS (SELECT min(data_dte) AS lo, max(data_dte) AS hi FROM enriched),
grid_monthly AS (SELECT fg_continent AS g, data_dte, coalesce(sum(total), 0) AS passengers FROM enriched
                 WHERE fg_continent IS NOT NULL AND data_dte IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT k.g, CAST(m.data_dte AS DATE) AS data_dte, coalesce(gm.passengers, 0) AS passengers
  FROM (SELECT DISTINCT g FROM grid_monthly) k
  CROSS JOIN (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS data_dte FROM grid_bounds) m
  LEFT JOIN grid_monthly gm ON gm.g = k.g AND gm.data_dte = CAST(m.data_dte AS DATE)
), means AS (SELECT g, CAST(month(data_dte) AS INTEGER) AS month, avg(passengers) AS mean_passengers
          FROM grid  GROUP BY ALL),
idx AS (SELECT *, CASE WHEN avg(mean_passengers) OVER (PARTITION BY g) <> 0
                      THEN mean_passengers / avg(mean_passengers) OVER (PARTITION BY g) END AS seasonal_index
        FROM means)
SELECT g AS fg_continent, month, mean_passengers, seasonal_index,
  seasonal_index IS NOT NULL AND row_number() OVER (PARTITION BY g ORDER BY seasonal_index DESC NULLS LAST, month) = 1 AS is_peak,
  seasonal_index IS NOT NULL AND row_number() OVER (PARTITION BY g ORDER BY seasonal_index ASC NULLS LAST, month) = 1 AS is_trough
FROM idx
