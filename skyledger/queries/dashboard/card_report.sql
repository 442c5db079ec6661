SELECT request_id, city, coalesce(city_label, city) AS city_label,
       coalesce(printf('%.1f °C', avg_temp), '—') AS avg_temp_text,
       coalesce(if(avg_temp_delta > 0, '+', '') || printf('%.1f °C', avg_temp_delta), 'sem base comparativa')
           AS delta_text,
       coalesce(printf('%.1f °C', latest_max_temp), '—') AS max_temp_text,
       coalesce(printf('%.1f mm', precip_total), '—') AS precip_text,
       coalesce(printf('%.1f mm/dia', et0_latest), '—') AS et0_text
FROM (
    SELECT request_id, city, round(COLUMNS(* EXCLUDE (request_id, city))::DECIMAL(28, 10), 6)::DOUBLE
    FROM city_cards
)
LEFT JOIN city_labels USING (city)
