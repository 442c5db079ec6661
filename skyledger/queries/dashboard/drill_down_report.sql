SELECT request_id, city, day,
       coalesce(printf('%.1f °C', min_temp), '—') AS min_temp_text,
       coalesce(printf('%.1f °C', max_temp), '—') AS max_temp_text,
       printf('%.1f mm', total_precipitation) AS precip_text,
       coalesce(printf('%.1f %%', round(avg_humidity::DECIMAL(28, 10), 6)::DOUBLE), '—') AS humidity_text
FROM hourly_kpis
JOIN (SELECT DISTINCT request_id, city, record_time::DATE AS day FROM selected_hours) USING (city, day)
