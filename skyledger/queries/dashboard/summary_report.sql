SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY city))::INTEGER AS row_position,
       city_label,
       coalesce(printf('%.1f', avg_temp), '—') AS avg_temp_text,
       coalesce(printf('%.1f', max_temp), '—') AS max_temp_text,
       coalesce(printf('%.1f', total_precipitation), '—') AS precip_text,
       coalesce(printf('%.1f', total_et0_fao_evapotranspiration), '—') AS et0_text,
       coalesce(printf('%.1f', avg_wind_speed_10m), '—') AS wind_text
FROM (
    SELECT request_id, city, city_label, round(COLUMNS('^(avg|max|total)_')::DECIMAL(28, 10), 6)::DOUBLE
    FROM city_period_summary
)
