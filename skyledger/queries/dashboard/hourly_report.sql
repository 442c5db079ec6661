SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY record_time))::INTEGER AS row_position,
       city, record_time,
       coalesce(printf('%.1f', temperature_2m::DOUBLE), '—') AS temperature_text,
       coalesce(printf('%.0f', relative_humidity_2m::DOUBLE), '—') AS humidity_text,
       coalesce(printf('%.2f', precipitation::DOUBLE), '—') AS precip_text,
       coalesce(printf('%.2f', et0_fao_evapotranspiration::DOUBLE), '—') AS et0_text
FROM selected_hours
