SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month, usg_apt_id, fg_apt_id, airlineid
    ORDER BY loaded_at DESC, total DESC NULLS LAST, scheduled DESC NULLS LAST, data_dte DESC NULLS LAST, usg_apt DESC NULLS LAST, usg_wac DESC NULLS LAST, fg_apt DESC NULLS LAST, fg_wac DESC NULLS LAST, carrier DESC NULLS LAST, carriergroup DESC NULLS LAST, charter DESC NULLS LAST) AS rn
  FROM clean WHERE year IS NOT NULL AND month IS NOT NULL AND usg_apt_id IS NOT NULL AND fg_apt_id IS NOT NULL AND airlineid IS NOT NULL) c WHERE rn = 1
