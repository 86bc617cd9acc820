SELECT year, count(*) AS rows, count_if(lag_days > 400) AS late_rows,
  count_if(lag_days > 400) / count(*) AS late_share, CAST(max(lag_days) AS INTEGER) AS max_lag_days_seen
FROM (SELECT year, datediff('day', data_dte, CAST(loaded_at AS DATE)) AS lag_days FROM clean
      WHERE data_dte IS NOT NULL) c GROUP BY year
