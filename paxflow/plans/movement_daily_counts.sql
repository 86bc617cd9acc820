SELECT origin, day, count(*) AS flights, count(DISTINCT destination) AS destinations,
  count_if(destination IS NULL) AS unknown_destination
FROM movements WHERE origin IS NOT NULL AND day IS NOT NULL GROUP BY ALL
