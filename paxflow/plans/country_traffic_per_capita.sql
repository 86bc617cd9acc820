SELECT fg_iso_country_alpha3, year, passengers, population,
  CASE WHEN population <> 0 THEN passengers * 1000 / population END AS per_1000
FROM (SELECT fg_iso_country_alpha3, year, coalesce(sum(total), 0) AS passengers, max(fg_population) AS population
      FROM enriched WHERE fg_iso_country_alpha3 IS NOT NULL AND year IS NOT NULL GROUP BY ALL) a
