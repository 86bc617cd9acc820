-- Shared steps of the route pipeline in DuckDB SQL: ordered code corrections,
-- typed and corrected facts, the airport dimension, the gap-filled indicator
-- panel, annual fuel prices and the enriched table.
walk(start_code, cur, last_rule, fired) AS (
  SELECT DISTINCT old_code, old_code, 0, 0 FROM code_fixes
  UNION ALL
  SELECT w.start_code, r.new_code, r.rule_no, w.fired + 1
  FROM walk w JOIN code_fixes r ON r.old_code = w.cur AND r.rule_no > w.last_rule
),
chains AS (
  SELECT w.start_code, w.fired AS step, r.rule_no, r.old_code, r.new_code, r.reason
  FROM walk w JOIN code_fixes r ON r.rule_no = w.last_rule WHERE w.fired > 0
),
mapping AS (
  SELECT start_code AS old_code, arg_max(cur, fired) AS final_code,
         CAST(max(fired) AS INTEGER) AS rules_fired
  FROM walk GROUP BY start_code
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(year) AS DOUBLE) END AS d_year,
    CASE WHEN regexp_full_match(trim(month), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(month) AS DOUBLE) END AS d_month,
    CASE WHEN regexp_full_match(trim(usg_apt_id), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(usg_apt_id) AS DOUBLE) END AS d_usg_apt_id,
    CASE WHEN regexp_full_match(trim(usg_wac), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(usg_wac) AS DOUBLE) END AS d_usg_wac,
    CASE WHEN regexp_full_match(trim(fg_apt_id), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fg_apt_id) AS DOUBLE) END AS d_fg_apt_id,
    CASE WHEN regexp_full_match(trim(fg_wac), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fg_wac) AS DOUBLE) END AS d_fg_wac,
    CASE WHEN regexp_full_match(trim(airlineid), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(airlineid) AS DOUBLE) END AS d_airlineid,
    CASE WHEN regexp_full_match(trim(scheduled), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(scheduled) AS DOUBLE) END AS d_scheduled,
    CASE WHEN regexp_full_match(trim(charter), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(charter) AS DOUBLE) END AS d_charter,
    CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total) AS DOUBLE) END AS d_total
  FROM route_months
),
typed AS (
  SELECT usg_apt, fg_apt, carrier, carriergroup AS raw_group, loaded_at,
    CASE WHEN d_year = floor(d_year) AND d_year < 2147483648.0 AND d_year >= -2147483648.0 THEN CAST(d_year AS INTEGER) END AS year,
    CASE WHEN d_month = floor(d_month) AND d_month < 2147483648.0 AND d_month >= -2147483648.0 THEN CAST(d_month AS INTEGER) END AS month,
    CASE WHEN d_usg_apt_id = floor(d_usg_apt_id) AND d_usg_apt_id < 9223372036854775808.0 AND d_usg_apt_id >= -9223372036854775808.0 THEN CAST(d_usg_apt_id AS BIGINT) END AS usg_apt_id,
    CASE WHEN d_usg_wac = floor(d_usg_wac) AND d_usg_wac < 9223372036854775808.0 AND d_usg_wac >= -9223372036854775808.0 THEN CAST(d_usg_wac AS BIGINT) END AS usg_wac,
    CASE WHEN d_fg_apt_id = floor(d_fg_apt_id) AND d_fg_apt_id < 9223372036854775808.0 AND d_fg_apt_id >= -9223372036854775808.0 THEN CAST(d_fg_apt_id AS BIGINT) END AS fg_apt_id,
    CASE WHEN d_fg_wac = floor(d_fg_wac) AND d_fg_wac < 9223372036854775808.0 AND d_fg_wac >= -9223372036854775808.0 THEN CAST(d_fg_wac AS BIGINT) END AS fg_wac,
    CASE WHEN d_airlineid = floor(d_airlineid) AND d_airlineid < 9223372036854775808.0 AND d_airlineid >= -9223372036854775808.0 THEN CAST(d_airlineid AS BIGINT) END AS airlineid,
    CASE WHEN d_scheduled = floor(d_scheduled) AND d_scheduled < 9223372036854775808.0 AND d_scheduled >= -9223372036854775808.0 THEN CAST(d_scheduled AS BIGINT) END AS scheduled,
    CASE WHEN d_charter = floor(d_charter) AND d_charter < 9223372036854775808.0 AND d_charter >= -9223372036854775808.0 THEN CAST(d_charter AS BIGINT) END AS charter,
    CASE WHEN d_total = floor(d_total) AND d_total < 9223372036854775808.0 AND d_total >= -9223372036854775808.0 THEN CAST(d_total AS BIGINT) END AS total
  FROM parsed
),
clean AS (
  SELECT t.year, t.month,
    CASE WHEN t.year BETWEEN 1 AND 9999 AND t.month BETWEEN 1 AND 12
         THEN make_date(t.year, t.month, 1) END AS data_dte,
    t.usg_apt_id, coalesce(mu.final_code, t.usg_apt) AS usg_apt, t.usg_wac,
    t.fg_apt_id, coalesce(mf.final_code, t.fg_apt) AS fg_apt, t.fg_wac,
    t.airlineid, t.carrier,
    CASE t.raw_group WHEN '1' THEN 'Domestic' WHEN '0' THEN 'Foreign' END AS carriergroup,
    t.scheduled, t.charter, t.total, t.loaded_at
  FROM typed t
  LEFT JOIN mapping mu ON t.usg_apt = mu.old_code
  LEFT JOIN mapping mf ON t.fg_apt = mf.old_code
),
country_name_of AS (SELECT code, min(name) AS country_name FROM country_names GROUP BY code),
airports AS (
  SELECT g.id, g.iata_code, g.name AS airport_name, g.type AS airport_type, c.country_name,
    g.latitude_deg, g.longitude_deg,
    CASE WHEN g.type = 'seaplane_base' THEN 0.0 ELSE g.elevation_ft END AS elevation_ft,
    g.continent, g.iso_country, g.iso_region, g.municipality
  FROM gateways g LEFT JOIN country_name_of c ON g.iso_country = c.code
),
alpha3 AS (SELECT alpha2, min(alpha3) AS alpha3 FROM country_codes GROUP BY alpha2),
economies AS (
  SELECT DISTINCT a3.alpha3 AS economy
  FROM (SELECT usg_apt AS code FROM clean UNION SELECT fg_apt FROM clean) c
  JOIN airports a ON c.code = a.iata_code
  JOIN alpha3 a3 ON a.iso_country = a3.alpha2
),
bounds AS (SELECT min(year) AS lo, max(year) AS hi FROM clean),
feed_rows AS (
  SELECT row_number() OVER () AS row_id, * FROM (
    SELECT economy, series, COLUMNS('^YR[0-9]+$') FROM indicator_feed
    WHERE series IN ('SP.POP.TOTL', 'NY.GDP.MKTP.CD', 'NY.GDP.PCAP.CD', 'TG.VAL.TOTL.GD.ZS', 'ST.INT.ARVL', 'FP.CPI.TOTL.ZG', 'IS.AIR.DPRT', 'PA.NUS.FCRF', 'BM.TRF.PWKR.CD.DT', 'BX.TRF.PWKR.CD.DT')) d
),
feed_long AS (
  SELECT row_id, economy, series, CAST(substr(label, 3) AS INTEGER) AS year, CAST(text AS VARCHAR) AS text
  FROM feed_rows UNPIVOT INCLUDE NULLS (text FOR label IN (COLUMNS('^YR[0-9]+$')))
),
feed_values AS (
  SELECT row_id, economy, series, year, CASE WHEN regexp_full_match(trim(text), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(text) AS DOUBLE) END AS value FROM feed_long
),
scoped AS (
  SELECT v.*, row_number() OVER (PARTITION BY row_id ORDER BY year) AS pos
  FROM feed_values v, bounds b
  WHERE v.economy IN (SELECT economy FROM economies) AND v.year BETWEEN b.lo AND b.hi
),
neighbours AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN value END IGNORE NULLS) OVER up AS pv,
    last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER up AS pp,
    last_value(CASE WHEN value IS NOT NULL THEN value END IGNORE NULLS) OVER down AS nv,
    last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER down AS np
  FROM scoped
  WINDOW up AS (PARTITION BY row_id ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         down AS (PARTITION BY row_id ORDER BY year DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
filled AS (
  SELECT row_id, economy, series, year,
    coalesce(value, pv + (nv - pv) * (pos - pp) / (np - pp), pv, nv) AS value,
    CASE WHEN value IS NOT NULL THEN 1 WHEN pv IS NOT NULL AND nv IS NOT NULL THEN 2
         WHEN pv IS NOT NULL OR nv IS NOT NULL THEN 3 ELSE 4 END AS status_rank
  FROM neighbours
),
panel AS (
  SELECT * FROM (
    SELECT economy, year,
      avg(CASE WHEN series = 'SP.POP.TOTL' THEN value END) AS population,
      avg(CASE WHEN series = 'NY.GDP.MKTP.CD' THEN value END) AS gdp,
      avg(CASE WHEN series = 'NY.GDP.PCAP.CD' THEN value END) AS gdp_per_capita,
      avg(CASE WHEN series = 'TG.VAL.TOTL.GD.ZS' THEN value END) AS trade_pct_gdp,
      avg(CASE WHEN series = 'ST.INT.ARVL' THEN value END) AS tourism_arrivals,
      avg(CASE WHEN series = 'FP.CPI.TOTL.ZG' THEN value END) AS inflation_cp,
      avg(CASE WHEN series = 'IS.AIR.DPRT' THEN value END) AS air_departures,
      avg(CASE WHEN series = 'PA.NUS.FCRF' THEN value END) AS USD_exchange_rate,
      avg(CASE WHEN series = 'BM.TRF.PWKR.CD.DT' THEN value END) AS remittances_paid,
      avg(CASE WHEN series = 'BX.TRF.PWKR.CD.DT' THEN value END) AS remittances_received
    FROM filled GROUP BY economy, year) p
  WHERE coalesce(population, gdp, gdp_per_capita, trade_pct_gdp, tourism_arrivals, inflation_cp, air_departures, USD_exchange_rate, remittances_paid, remittances_received) IS NOT NULL
),
fuel AS (
  SELECT CAST(year(period) AS INTEGER) AS year, avg(price) AS jet_fuel_price
  FROM fuel_prices WHERE series_id = 'JETF.GULF.SPOT.M' GROUP BY 1
),
enriched AS (
  SELECT c.*,
    ua.airport_name AS usg_airport_name,
    ua.airport_type AS usg_airport_type,
    ua.country_name AS usg_country_name,
    ua.latitude_deg AS usg_latitude_deg,
    ua.longitude_deg AS usg_longitude_deg,
    ua.elevation_ft AS usg_elevation_ft,
    ua.continent AS usg_continent,
    ua.iso_country AS usg_iso_country,
    ua.iso_region AS usg_iso_region,
    ua.municipality AS usg_municipality,
    fa.airport_name AS fg_airport_name,
    fa.airport_type AS fg_airport_type,
    fa.country_name AS fg_country_name,
    fa.latitude_deg AS fg_latitude_deg,
    fa.longitude_deg AS fg_longitude_deg,
    fa.elevation_ft AS fg_elevation_ft,
    fa.continent AS fg_continent,
    fa.iso_country AS fg_iso_country,
    fa.iso_region AS fg_iso_region,
    fa.municipality AS fg_municipality,
    u3.alpha3 AS usg_iso_country_alpha3,
    f3.alpha3 AS fg_iso_country_alpha3,
    up.population AS usg_population,
    up.gdp AS usg_gdp,
    up.gdp_per_capita AS usg_gdp_per_capita,
    up.trade_pct_gdp AS usg_trade_pct_gdp,
    up.tourism_arrivals AS usg_tourism_arrivals,
    up.inflation_cp AS usg_inflation_cp,
    up.air_departures AS usg_air_departures,
    up.USD_exchange_rate AS usg_USD_exchange_rate,
    up.remittances_paid AS usg_remittances_paid,
    up.remittances_received AS usg_remittances_received,
    fp.population AS fg_population,
    fp.gdp AS fg_gdp,
    fp.gdp_per_capita AS fg_gdp_per_capita,
    fp.trade_pct_gdp AS fg_trade_pct_gdp,
    fp.tourism_arrivals AS fg_tourism_arrivals,
    fp.inflation_cp AS fg_inflation_cp,
    fp.air_departures AS fg_air_departures,
    fp.USD_exchange_rate AS fg_USD_exchange_rate,
    fp.remittances_paid AS fg_remittances_paid,
    fp.remittances_received AS fg_remittances_received,
    fu.jet_fuel_price
  FROM clean c
  LEFT JOIN airports ua ON c.usg_apt = ua.iata_code
  LEFT JOIN airports fa ON c.fg_apt = fa.iata_code
  LEFT JOIN alpha3 u3 ON ua.iso_country = u3.alpha2
  LEFT JOIN alpha3 f3 ON fa.iso_country = f3.alpha2
  LEFT JOIN panel up ON u3.alpha3 = up.economy AND c.year = up.year
  LEFT JOIN panel fp ON f3.alpha3 = fp.economy AND c.year = fp.year
  LEFT JOIN fuel fu ON c.year = fu.year
)
