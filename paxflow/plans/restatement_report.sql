WITH v AS (
  SELECT DISTINCT * FROM clean
  WHERE year IS NOT NULL AND month IS NOT NULL AND usg_apt_id IS NOT NULL
    AND fg_apt_id IS NOT NULL AND airlineid IS NOT NULL),
w AS (
  SELECT year, month, usg_apt_id, fg_apt_id, airlineid, total AS current_total,
    row_number() OVER (PARTITION BY year, month, usg_apt_id, fg_apt_id, airlineid
                       ORDER BY loaded_at DESC, total DESC NULLS LAST, scheduled DESC NULLS LAST, data_dte DESC NULLS LAST, usg_apt DESC NULLS LAST, usg_wac DESC NULLS LAST, fg_apt DESC NULLS LAST, fg_wac DESC NULLS LAST, carrier DESC NULLS LAST, carriergroup DESC NULLS LAST, charter DESC NULLS LAST) AS rn
  FROM v),
a AS (
  SELECT year, month, usg_apt_id, fg_apt_id, airlineid, count(*) AS versions,
    min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
    min(total) AS min_total, max(total) AS max_total
  FROM v GROUP BY ALL HAVING count(*) >= 2)
SELECT a.*, w.current_total FROM a
JOIN w USING (year, month, usg_apt_id, fg_apt_id, airlineid) WHERE w.rn = 1
