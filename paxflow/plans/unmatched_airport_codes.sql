SELECT role, code, count(*) AS rows, coalesce(sum(total), 0) AS passengers, min(year) AS first_year, max(year) AS last_year
FROM (SELECT 'usg' AS role, usg_apt AS code, year, total FROM clean UNION ALL SELECT 'fg', fg_apt, year, total FROM clean) r WHERE code IS NOT NULL AND code NOT IN (SELECT iata_code FROM gateways WHERE iata_code IS NOT NULL)
GROUP BY role, code
