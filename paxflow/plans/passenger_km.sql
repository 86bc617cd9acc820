SELECT year, fg_continent, passengers, passenger_km,
  CASE WHEN passengers <> 0 THEN passenger_km / passengers END AS avg_trip_km
FROM (SELECT year, fg_continent, coalesce(sum(total), 0) AS passengers,
        sum(total * 2 * 6371.0 * asin(least(1.0, sqrt(
          pow(sin((radians(fg_latitude_deg) - radians(usg_latitude_deg)) / 2), 2)
          + cos(radians(usg_latitude_deg)) * cos(radians(fg_latitude_deg))
            * pow(sin((radians(fg_longitude_deg) - radians(usg_longitude_deg)) / 2), 2))))) AS passenger_km
      FROM enriched
      WHERE year IS NOT NULL AND fg_continent IS NOT NULL AND usg_latitude_deg IS NOT NULL
        AND usg_longitude_deg IS NOT NULL AND fg_latitude_deg IS NOT NULL AND fg_longitude_deg IS NOT NULL
      GROUP BY ALL) a
