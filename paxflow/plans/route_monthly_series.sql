WITH m AS (SELECT usg_apt, fg_apt, data_dte, coalesce(sum(total), 0) AS passengers FROM clean
           WHERE usg_apt IS NOT NULL AND fg_apt IS NOT NULL AND data_dte IS NOT NULL GROUP BY ALL),
s AS (SELECT usg_apt, fg_apt, min(data_dte) AS lo, max(data_dte) AS hi FROM m GROUP BY ALL),
g AS (SELECT usg_apt, fg_apt, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS data_dte FROM s)
SELECT g.usg_apt, g.fg_apt, g.data_dte, coalesce(m.passengers, 0) AS passengers
FROM g LEFT JOIN m USING (usg_apt, fg_apt, data_dte)
