SELECT year, usg_apt, fg_apt, usg_gdp, fg_gdp, jet_fuel_price FROM enriched
ORDER BY year NULLS FIRST, usg_apt NULLS FIRST, fg_apt NULLS FIRST, usg_gdp NULLS FIRST,
         fg_gdp NULLS FIRST, jet_fuel_price NULLS FIRST
LIMIT 5
