SELECT request_id, city, avg_temp, avg_temp_delta, latest_max_temp, precip_total, et0_latest
FROM chosen_cities
LEFT JOIN (
    SELECT request_id, city, avg_temp,
           round(avg_temp - lead(avg_temp) OVER latest_first + 1e-12, 10) AS avg_temp_delta,
           max_temp::DOUBLE AS latest_max_temp,
           coalesce(sum(total_precipitation) OVER (PARTITION BY request_id, city), 0)::DOUBLE AS precip_total,
           total_et0_fao_evapotranspiration::DOUBLE AS et0_latest
    FROM selected_days
    WINDOW latest_first AS (PARTITION BY request_id, city ORDER BY day DESC)
    QUALIFY row_number() OVER latest_first = 1
) USING (request_id, city)
WHERE request_id IN (SELECT request_id FROM selected_days)
