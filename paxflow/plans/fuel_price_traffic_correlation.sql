WITH yp AS (SELECT year, sum(total) AS p FROM clean WHERE year IS NOT NULL GROUP BY year),
lv AS (SELECT yp.year, CAST(yp.p AS DOUBLE) AS p, fuel.jet_fuel_price AS f FROM yp JOIN fuel USING (year)
       WHERE yp.p > 0 AND fuel.jet_fuel_price IS NOT NULL),
ch AS (SELECT (a.p - b.p) / b.p AS p, (a.f - b.f) / b.f AS f FROM lv a JOIN lv b ON b.year = a.year - 1)
SELECT (SELECT count(*) FROM lv) AS n_levels,
  (SELECT CASE WHEN count(*) >= 3 AND min(p) < max(p) AND min(f) < max(f) THEN corr(p, f) END FROM lv) AS corr_levels,
  (SELECT count(*) FROM ch) AS n_changes,
  (SELECT CASE WHEN count(*) >= 3 AND min(p) < max(p) AND min(f) < max(f) THEN corr(p, f) END FROM ch) AS corr_changes
