SELECT origin, day, count(*) AS flights
FROM movements WHERE origin IS NOT NULL AND day IS NOT NULL GROUP BY ALL
