WITH m AS (SELECT origin, destination, (epoch_us(last_seen) - epoch_us(first_seen)) / 60000000.0 AS minutes
           FROM movements WHERE origin IS NOT NULL AND destination IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY origin, destination ORDER BY minutes) AS rn,
        count(*) OVER (PARTITION BY origin, destination) AS n FROM m)
SELECT origin, destination, max(n) AS flights, min(minutes) AS min_minutes,
  max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN minutes END) AS median_minutes, max(minutes) AS max_minutes
FROM r GROUP BY ALL
