SELECT CAST(row_number() OVER (ORDER BY passengers DESC, usg_apt, fg_apt) AS INTEGER) AS rank, usg_apt, fg_apt, passengers
FROM (SELECT usg_apt, fg_apt, coalesce(sum(total), 0) AS passengers FROM clean WHERE usg_apt IS NOT NULL AND fg_apt IS NOT NULL GROUP BY ALL) a
ORDER BY passengers DESC, usg_apt, fg_apt LIMIT 20
