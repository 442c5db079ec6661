SELECT city, coalesce(city_label, city) AS city_label, day, bronze_record_id,
       COLUMNS('^(avg|max|total)_')::DOUBLE
FROM newest_days
LEFT JOIN city_labels USING (city)
