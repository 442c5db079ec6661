SELECT city, coalesce(city_label, city) AS city_label, record_time, bronze_record_id,
       COLUMNS(['temperature_2m', 'relative_humidity_2m', 'precipitation', 'et0_fao_evapotranspiration'])::DOUBLE
FROM newest_hours
LEFT JOIN city_labels USING (city)
