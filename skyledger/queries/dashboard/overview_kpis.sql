SELECT request_id, last_day, strftime(last_day, '%d/%m/%Y') AS last_day_text,
       round(avg(avg_temp) FILTER (day = last_day) + 1e-12, 10) AS last_day_avg_temp,
       (sum(total_et0_fao_evapotranspiration) FILTER (day = last_day) * 1000000)::DOUBLE
           / (count(total_et0_fao_evapotranspiration) FILTER (day = last_day) * 1e6) AS last_day_avg_et0,
       coalesce(sum(total_precipitation), 0)::DOUBLE AS total_precipitation,
       round(avg(avg_wind_speed_10m) + 1e-12, 10) AS avg_wind_speed_10m
FROM (SELECT *, max(day) OVER (PARTITION BY request_id) AS last_day FROM selected_days)
GROUP BY 1, 2
