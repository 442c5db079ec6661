SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY day, city) AS row_position,
       city, city_label, day, COLUMNS('^(avg|max|total)_')::DOUBLE
FROM selected_days
