SELECT origin, destination, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS flights,
  avg((epoch_us(last_seen) - epoch_us(first_seen)) / 60000000.0) AS avg_minutes, count(DISTINCT icao24) AS distinct_aircraft
FROM movements WHERE origin IS NOT NULL AND destination IS NOT NULL AND day IS NOT NULL GROUP BY ALL
