SELECT request_id, city, coalesce(city_label, city) AS city_label,
       unnest(['temperature_2m', 'relative_humidity_2m', 'precipitation', 'et0_fao_evapotranspiration'])
           AS metric,
       point_position, record_time,
       unnest([temperature_2m, relative_humidity_2m, precipitation, et0_fao_evapotranspiration])::DOUBLE
           AS metric_value
FROM (
    SELECT *, (row_number() OVER (PARTITION BY request_id ORDER BY record_time))::INTEGER AS point_position
    FROM selected_hours
)
LEFT JOIN city_labels USING (city)
