WITH m AS (SELECT usg_apt, fg_apt, data_dte, coalesce(sum(total), 0) AS passengers FROM clean
           WHERE usg_apt IS NOT NULL AND fg_apt IS NOT NULL AND data_dte IS NOT NULL GROUP BY ALL),
s AS (SELECT usg_apt, fg_apt, min(data_dte) AS lo, (SELECT max(data_dte) FROM clean) AS hi FROM m GROUP BY ALL),
g AS (SELECT usg_apt, fg_apt, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS d FROM s),
x AS (SELECT g.usg_apt AS u, g.fg_apt AS f, g.d, coalesce(m.passengers, 0) AS n
      FROM g LEFT JOIN m ON m.usg_apt = g.usg_apt AND m.fg_apt = g.fg_apt AND m.data_dte = g.d),
starts AS (SELECT a.u, a.f, a.d FROM x a JOIN x b ON b.u = a.u AND b.f = a.f AND b.d = a.d - INTERVAL 1 MONTH WHERE a.n <= 0 AND b.n > 0),
runs AS (SELECT s.u, s.f, s.d AS suspended, min(x.d) AS resumed FROM starts s LEFT JOIN x ON x.u = s.u AND x.f = s.f AND x.d > s.d AND x.n > 0
         GROUP BY ALL),
sized AS (SELECT *, CAST(datediff('month', suspended, coalesce(resumed, (SELECT max(data_dte) FROM clean) + INTERVAL 1 MONTH)) AS INTEGER) AS months FROM runs)
SELECT u AS usg_apt, f AS fg_apt, suspended, resumed, months,
  (SELECT CAST(sum(n) AS BIGINT) FROM x WHERE x.u = r.u AND x.f = r.f AND x.d < suspended AND x.d >= suspended - INTERVAL 12 MONTH) AS passengers_before,
  (SELECT CAST(sum(n) AS BIGINT) FROM x WHERE x.u = r.u AND x.f = r.f AND x.d >= resumed AND x.d < resumed + INTERVAL 12 MONTH) AS passengers_after
FROM sized r WHERE months >= 3
