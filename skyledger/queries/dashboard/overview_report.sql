SELECT request_id, last_day_text,
       coalesce(printf('%.1f °C', last_day_avg_temp), '—') AS avg_temp_text,
       coalesce(printf('%.1f mm', total_precipitation), '—') AS precip_text,
       coalesce(printf('%.1f mm/dia', last_day_avg_et0), '—') AS et0_text,
       coalesce(printf('%.1f km/h', avg_wind_speed_10m), '—') AS wind_text
FROM (
    SELECT request_id, last_day_text, round(COLUMNS('avg_|total_')::DECIMAL(28, 10), 6)::DOUBLE
    FROM overview_kpis
)
