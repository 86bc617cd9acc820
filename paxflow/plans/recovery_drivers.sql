WITH country AS (
  SELECT fg_iso_country_alpha3 AS c, coalesce(sum(total) FILTER (WHERE year = 2024), 0) / sum(total) FILTER (WHERE year = 2019) AS recovery
  FROM enriched WHERE fg_iso_country_alpha3 IS NOT NULL GROUP BY ALL HAVING sum(total) FILTER (WHERE year = 2019) <> 0
),
wide AS (
  SELECT fg_iso_country_alpha3 AS c, max(fg_population) AS population, max(fg_gdp) AS gdp, max(fg_gdp_per_capita) AS gdp_per_capita,
    max(fg_trade_pct_gdp) AS trade_pct_gdp, max(fg_tourism_arrivals) AS tourism_arrivals, max(fg_inflation_cp) AS inflation_cp,
    max(fg_air_departures) AS air_departures, max(fg_USD_exchange_rate) AS USD_exchange_rate,
    max(fg_remittances_paid) AS remittances_paid, max(fg_remittances_received) AS remittances_received
  FROM enriched WHERE year = 2019 GROUP BY ALL
),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR indicator IN (population, gdp, gdp_per_capita, trade_pct_gdp, tourism_arrivals,
  inflation_cp, air_departures, USD_exchange_rate, remittances_paid, remittances_received))),
known AS (SELECT l.indicator, l.value, k.recovery FROM long l JOIN country k USING (c) WHERE l.value IS NOT NULL),
ranks AS (
  SELECT a.indicator,
    (SELECT count(*) FILTER (WHERE b.value < a.value) + (count(*) FILTER (WHERE b.value = a.value) + 1) / 2.0 FROM known b WHERE b.indicator = a.indicator) AS rv,
    (SELECT count(*) FILTER (WHERE b.recovery < a.recovery) + (count(*) FILTER (WHERE b.recovery = a.recovery) + 1) / 2.0 FROM known b WHERE b.indicator = a.indicator) AS rr
  FROM known a
)
SELECT i.indicator, count(r.rv) AS countries, CASE WHEN min(rv) < max(rv) AND min(rr) < max(rr) THEN corr(rv, rr) END AS rank_correlation
FROM (SELECT DISTINCT indicator FROM (SELECT unnest(['population', 'gdp', 'gdp_per_capita', 'trade_pct_gdp', 'tourism_arrivals', 'inflation_cp',
  'air_departures', 'USD_exchange_rate', 'remittances_paid', 'remittances_received']) AS indicator)) i
LEFT JOIN ranks r USING (indicator) GROUP BY i.indicator
