SELECT year, usg_apt, fg_apt, coalesce(sum(total), 0) AS passengers, count(DISTINCT carrier) AS carriers,
  count(DISTINCT data_dte) AS months
FROM clean WHERE year IS NOT NULL AND usg_apt IS NOT NULL AND fg_apt IS NOT NULL GROUP BY ALL
