SELECT request_id, asked_at, coalesce(city_label, city) AS city_label, days.*
FROM chosen_cities
JOIN newest_days AS days USING (city)
LEFT JOIN city_labels USING (city)
WHERE day BETWEEN period_start AND period_end
