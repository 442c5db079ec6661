SELECT request_id, city, city_label, count(*) AS days,
       round(avg(avg_temp) + 1e-12, 10) AS avg_temp,
       max(max_temp)::DOUBLE AS max_temp,
       coalesce(sum(total_precipitation), 0)::DOUBLE AS total_precipitation,
       coalesce(sum(total_et0_fao_evapotranspiration), 0)::DOUBLE AS total_et0_fao_evapotranspiration,
       round(avg(avg_wind_speed_10m) + 1e-12, 10) AS avg_wind_speed_10m
FROM selected_days
GROUP BY 1, 2, 3
