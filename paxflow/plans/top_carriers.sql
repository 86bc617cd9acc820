SELECT CAST(row_number() OVER (ORDER BY passengers DESC, carrier) AS INTEGER) AS rank, carrier, passengers
FROM (SELECT carrier, coalesce(sum(total), 0) AS passengers FROM enriched WHERE carrier IS NOT NULL GROUP BY carrier) a
ORDER BY passengers DESC, carrier LIMIT 10
