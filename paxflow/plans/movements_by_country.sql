SELECT g.iso_country, m.day, count(*) AS departures, count(DISTINCT m.origin) AS airports
FROM movements m JOIN gateways g ON m.origin = g.ident WHERE m.day IS NOT NULL GROUP BY ALL
