SELECT request_id, metric, city_rank, city_label,
       coalesce(
           printf('%.1f', round(metric_value::DECIMAL(28, 10), 6)::DOUBLE)
           || CASE WHEN metric LIKE '%temp' THEN '°C' WHEN metric LIKE 'total%' THEN ' mm' ELSE ' km/h' END,
           '—'
       ) AS value_text
FROM city_ranking
