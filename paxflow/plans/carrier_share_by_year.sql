WITH yc AS (SELECT year, carrier, coalesce(sum(total), 0) AS passengers FROM enriched
             WHERE year IS NOT NULL AND carrier IS NOT NULL GROUP BY year, carrier),
     yt AS (SELECT year, sum(passengers) AS year_passengers FROM yc GROUP BY year),
     top AS (SELECT CAST(row_number() OVER (ORDER BY passengers DESC, carrier) AS INTEGER) AS rank, carrier, passengers
FROM (SELECT carrier, coalesce(sum(total), 0) AS passengers FROM enriched WHERE carrier IS NOT NULL GROUP BY carrier) a
ORDER BY passengers DESC, carrier LIMIT 10)
SELECT yc.year, yc.carrier, yc.passengers, CAST(yt.year_passengers AS BIGINT) AS year_passengers,
       CASE WHEN yt.year_passengers <> 0 THEN yc.passengers / yt.year_passengers END AS share
FROM yc JOIN yt USING (year) WHERE yc.carrier IN (SELECT carrier FROM top)
