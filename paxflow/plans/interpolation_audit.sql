SELECT economy, series, year,
  ['observed', 'interpolated', 'edge_filled', 'missing'][min(status_rank)] AS status, avg(value) AS value
FROM filled GROUP BY economy, series, year
