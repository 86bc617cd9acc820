WITH entries AS (
  SELECT * FROM (SELECT usg_apt_id AS id, usg_apt AS code, year, total FROM clean
                 UNION ALL SELECT fg_apt_id, fg_apt, year, total FROM clean)
  WHERE id IS NOT NULL AND code IS NOT NULL AND year IS NOT NULL
),
latest AS (
  SELECT id, code AS new_code FROM (SELECT id, code, year, count(*) AS n FROM entries GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY year DESC, n DESC, code) = 1
)
SELECT e.id AS airport_id, e.code AS old_code, l.new_code, count(*) AS rows, CAST(coalesce(sum(e.total), 0) AS BIGINT) AS passengers,
  min(e.year) AS first_year, max(e.year) AS last_year,
  (SELECT count(*) FROM entries o WHERE o.code = e.code AND o.id <> e.id) AS other_rows,
  e.code IN (SELECT iata_code FROM gateways WHERE iata_code IS NOT NULL) AS known
FROM entries e JOIN latest l ON l.id = e.id AND l.new_code <> e.code
GROUP BY e.id, e.code, l.new_code
