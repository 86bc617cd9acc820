SELECT year, fg_continent, scheduled, charter,
  CASE WHEN scheduled + charter <> 0 THEN charter / (scheduled + charter) END AS charter_share
FROM (SELECT year, fg_continent, coalesce(sum(scheduled), 0) AS scheduled, coalesce(sum(charter), 0) AS charter
      FROM enriched WHERE year IS NOT NULL AND fg_continent IS NOT NULL GROUP BY ALL) a
