SELECT city, coalesce(city_label, city) AS city_label, day,
       d.total_et0_fao_evapotranspiration::DOUBLE AS total_et0_fao_evapotranspiration,
       d.total_et0_fao_evapotranspiration > 5 AS high_demand
FROM newest_days d
LEFT JOIN city_labels USING (city)
