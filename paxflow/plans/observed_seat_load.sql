WITH kept AS (
  SELECT m.movement_id, m.icao24, m.day, CASE WHEN o.iso_country = 'US' THEN o.iata_code ELSE d.iata_code END AS usg_apt,
    CASE WHEN o.iso_country = 'US' THEN d.iata_code ELSE o.iata_code END AS fg_apt
  FROM movements m JOIN gateways o ON o.ident = m.origin JOIN gateways d ON d.ident = m.destination
  WHERE o.iata_code IS NOT NULL AND d.iata_code IS NOT NULL AND (o.iso_country = 'US') <> (d.iso_country = 'US')
),
seated AS (
  SELECT k.usg_apt, k.fg_apt, CAST(date_trunc('month', k.day) AS DATE) AS month,
    (SELECT a.seats FROM aircraft a WHERE a.icao24 = k.icao24 AND a.valid_from <= k.day
     ORDER BY a.valid_from DESC, a.seats DESC NULLS LAST LIMIT 1) AS seats
  FROM kept k
),
flown AS (
  SELECT usg_apt, fg_apt, month, count(*) AS flights, count(*) FILTER (WHERE seats IS NULL) AS unknown_seats,
    CAST(coalesce(sum(seats), 0) AS BIGINT) AS seats
  FROM seated GROUP BY ALL
),
current_rows AS (
  SELECT usg_apt, fg_apt, data_dte, total FROM (
    SELECT *, row_number() OVER (PARTITION BY year, month, usg_apt_id, fg_apt_id, airlineid
      ORDER BY loaded_at DESC, total DESC NULLS LAST, scheduled DESC NULLS LAST, usg_apt DESC NULLS LAST,
        usg_wac DESC NULLS LAST, fg_apt DESC NULLS LAST) AS rn
    FROM clean WHERE year IS NOT NULL AND month IS NOT NULL AND usg_apt_id IS NOT NULL AND fg_apt_id IS NOT NULL AND airlineid IS NOT NULL)
  WHERE rn = 1
),
reported AS (
  SELECT usg_apt, fg_apt, data_dte AS month, CAST(sum(total) AS BIGINT) AS passengers
  FROM current_rows, (SELECT date_trunc('month', min(day)) AS lo, max(day) AS hi FROM movements)
  WHERE usg_apt IS NOT NULL AND fg_apt IS NOT NULL AND data_dte BETWEEN lo AND hi GROUP BY ALL
)
SELECT usg_apt, fg_apt, month, coalesce(flights, 0) AS flights, coalesce(unknown_seats, 0) AS unknown_seats,
  coalesce(seats, 0) AS seats, passengers, CASE WHEN seats > 0 THEN passengers / seats END AS load
FROM flown FULL JOIN reported USING (usg_apt, fg_apt, month)
