WITH grid_bounds AS (SELECT min(data_dte) AS lo, max(data_dte) AS hi FROM enriched),
grid_monthly AS (SELECT fg_continent AS g, data_dte, coalesce(sum(total), 0) AS passengers FROM enriched
                 WHERE fg_continent IS NOT NULL AND data_dte IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT k.g, CAST(m.data_dte AS DATE) AS data_dte, coalesce(gm.passengers, 0) AS passengers
  FROM (SELECT DISTINCT g FROM grid_monthly) k
  CROSS JOIN (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS data_dte FROM grid_bounds) m
  LEFT JOIN grid_monthly gm ON gm.g = k.g AND gm.data_dte = CAST(m.data_dte AS DATE)
),
base AS (SELECT g, month(data_dte) AS cal, passengers AS base FROM grid WHERE year(data_dte) = 2019),
later AS (SELECT x.g, x.data_dte, CASE WHEN b.base <> 0 THEN x.passengers / b.base END AS ratio
          FROM grid x LEFT JOIN base b ON b.g = x.g AND b.cal = month(x.data_dte)
          WHERE year(x.data_dte) > 2019),
trough AS (SELECT g, arg_min(data_dte, (ratio, data_dte)) AS trough_month, min(ratio) AS trough_ratio
           FROM later WHERE ratio IS NOT NULL GROUP BY g),
back AS (SELECT t.g, min(l.data_dte) AS recovered_month FROM trough t JOIN later l
         ON l.g = t.g AND l.data_dte > t.trough_month AND l.ratio >= 1.0 GROUP BY t.g)
SELECT t.g AS fg_continent, t.trough_month, t.trough_ratio, b.recovered_month,
  CAST(datediff('month', t.trough_month, b.recovered_month) AS INTEGER) AS months_to_recover
FROM trough t LEFT JOIN back b USING (g)
