SELECT data_dte, coalesce(sum(total), 0) AS passengers FROM enriched WHERE data_dte IS NOT NULL GROUP BY data_dte
