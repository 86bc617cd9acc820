WITH top AS (SELECT origin FROM movements WHERE origin IS NOT NULL GROUP BY origin
             ORDER BY count(*) DESC, origin LIMIT 1)
SELECT callsign, origin, destination FROM movements
WHERE origin = (SELECT origin FROM top) AND day = DATE '2024-09-15'
ORDER BY callsign NULLS FIRST, destination NULLS FIRST LIMIT 20
