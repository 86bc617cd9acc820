WITH places AS (SELECT ident, bool_or(iso_country = 'US') AS home FROM gateways GROUP BY ident),
flights AS (
  SELECT m.*, o.home AS from_home, d.home AS to_home FROM movements m
  JOIN places o ON o.ident = m.origin JOIN places d ON d.ident = m.destination WHERE m.origin <> m.destination
),
feeders AS (SELECT destination AS airport, last_seen FROM flights WHERE from_home AND to_home),
leaving AS (SELECT row_number() OVER () AS flight, origin AS airport, first_seen FROM flights WHERE from_home AND NOT to_home),
fed AS (
  SELECT l.airport, l.flight, count(f.airport) AS n FROM leaving l LEFT JOIN feeders f ON f.airport = l.airport
    AND l.first_seen BETWEEN f.last_seen + INTERVAL 60 MINUTE AND f.last_seen + INTERVAL 240 MINUTE
  GROUP BY ALL
),
departed AS (SELECT airport, count(*) AS departures, CAST(sum(n) AS BIGINT) AS connections, count(*) FILTER (WHERE n > 0) AS fed_departures
             FROM fed GROUP BY airport),
arrived AS (SELECT airport, count(*) AS feeders FROM feeders GROUP BY airport)
SELECT airport, coalesce(feeders, 0) AS feeders, coalesce(departures, 0) AS departures, coalesce(connections, 0) AS connections,
  coalesce(fed_departures, 0) AS fed_departures, fed_departures / departures AS fed_share
FROM arrived FULL JOIN departed USING (airport)
