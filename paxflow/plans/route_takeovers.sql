WITH y AS (SELECT usg_apt, fg_apt, carrier, year, coalesce(sum(total), 0) AS n FROM clean
           WHERE year IS NOT NULL AND usg_apt IS NOT NULL AND fg_apt IS NOT NULL AND carrier IS NOT NULL GROUP BY ALL),
gone AS (SELECT usg_apt, fg_apt, carrier, max(year) AS year, arg_max(n, year) AS lost FROM y WHERE n > 0 GROUP BY usg_apt, fg_apt, carrier
         HAVING max(year) < (SELECT max(year) FROM y)),
gains AS (
  SELECT g.carrier AS left_carrier, n.carrier AS successor, g.year, g.lost, n.n - coalesce(o.n, 0) AS gain
  FROM gone g JOIN y n ON n.usg_apt = g.usg_apt AND n.fg_apt = g.fg_apt AND n.year = g.year + 1 AND n.carrier <> g.carrier
  LEFT JOIN y o ON o.usg_apt = n.usg_apt AND o.fg_apt = n.fg_apt AND o.carrier = n.carrier AND o.year = g.year
)
SELECT left_carrier, successor, year, count(*) AS routes, CAST(sum(gain) AS BIGINT) AS gained_passengers,
  CAST(sum(lost) AS BIGINT) AS lost_passengers FROM gains WHERE gain > 0 GROUP BY ALL
