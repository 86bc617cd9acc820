WITH grid_bounds AS (SELECT min(data_dte) AS lo, max(data_dte) AS hi FROM enriched),
grid_monthly AS (SELECT fg_continent AS g, data_dte, coalesce(sum(total), 0) AS passengers FROM enriched
                 WHERE fg_continent IS NOT NULL AND data_dte IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT k.g, CAST(m.data_dte AS DATE) AS data_dte, coalesce(gm.passengers, 0) AS passengers
  FROM (SELECT DISTINCT g FROM grid_monthly) k
  CROSS JOIN (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS data_dte FROM grid_bounds) m
  LEFT JOIN grid_monthly gm ON gm.g = k.g AND gm.data_dte = CAST(m.data_dte AS DATE)
),
pts AS (SELECT g, data_dte, CAST(year(data_dte) AS DOUBLE) AS x, month(data_dte) AS cal, CAST(passengers AS DOUBLE) AS y FROM grid),
fit AS (SELECT g, cal, count(*) AS n, avg(x) AS mx, avg(y) AS my, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy
        FROM pts WHERE data_dte < DATE '2020-01-01' GROUP BY ALL),
fc AS (SELECT p.g, p.data_dte, p.y AS actual,
         CASE WHEN f.n >= 2 THEN f.my + (CASE WHEN f.sxx > 0 THEN f.sxy / f.sxx END) * (p.x - f.mx) END AS expected,
         CASE WHEN f.n >= 3 THEN sqrt(greatest(f.syy - (f.sxy / f.sxx) * f.sxy, 0) / (f.n - 2)
              * (1 + 1 / f.n + (p.x - f.mx) * (p.x - f.mx) / f.sxx)) END AS std_error
       FROM pts p LEFT JOIN fit f ON f.g = p.g AND f.cal = p.cal WHERE p.data_dte >= DATE '2020-01-01')
SELECT g AS fg_continent, data_dte, expected, std_error, expected - 1.96 * std_error AS lower,
       expected + 1.96 * std_error AS upper FROM fc
