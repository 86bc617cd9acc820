SELECT year, month, data_dte, usg_apt_id, usg_apt, usg_wac, fg_apt_id, fg_apt, fg_wac,
  airlineid, carrier, carriergroup, scheduled, charter, total, loaded_at
FROM route_months
WHERE year IN (SELECT CAST(range AS VARCHAR) FROM range(1990, 2025))
