SELECT carrier, list_sort(list(DISTINCT airlineid)) AS airline_ids, count(*) AS rows,
  coalesce(sum(total), 0) AS passengers, min(year) AS first_year, max(year) AS last_year
FROM clean WHERE carrier IS NOT NULL AND airlineid IS NOT NULL GROUP BY carrier HAVING count(DISTINCT airlineid) >= 2
