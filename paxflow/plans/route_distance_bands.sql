WITH far AS (
  SELECT year, usg_apt, fg_apt, total, 2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(fg_latitude_deg - usg_latitude_deg) / 2), 2)
    + cos(radians(usg_latitude_deg)) * cos(radians(fg_latitude_deg)) * pow(sin(radians(fg_longitude_deg - usg_longitude_deg) / 2), 2)))) AS km
  FROM enriched WHERE usg_apt IS NOT NULL AND fg_apt IS NOT NULL AND usg_latitude_deg IS NOT NULL AND usg_longitude_deg IS NOT NULL
    AND fg_latitude_deg IS NOT NULL AND fg_longitude_deg IS NOT NULL
),
pairs AS (SELECT year, CASE WHEN km < 1500 THEN 'short' WHEN km < 4000 THEN 'medium' ELSE 'long' END AS band, usg_apt, fg_apt,
            coalesce(sum(total), 0) AS n FROM far GROUP BY ALL),
bands AS (SELECT year, band, CAST(sum(n) AS BIGINT) AS passengers, count(*) FILTER (WHERE n > 0) AS routes FROM pairs GROUP BY ALL)
SELECT b.year, b.band, b.passengers, b.routes, CASE WHEN c.passengers <> 0 THEN b.passengers / c.passengers END AS ratio_to_2019
FROM bands b LEFT JOIN bands c ON c.band = b.band AND c.year = 2019
