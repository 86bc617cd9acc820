SELECT data_dte, fg_continent, coalesce(sum(total), 0) AS passengers FROM enriched
WHERE data_dte IS NOT NULL AND fg_continent IS NOT NULL GROUP BY data_dte, fg_continent
