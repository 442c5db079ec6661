-- Sums and maxima stay decimal. A mean is one division of two whole numbers, so it is rounded once.
SELECT city, bronze_record_id, ingestion_time, record_time::DATE AS day,
       (sum(temperature_2m) * 1000000)::DOUBLE / (count(temperature_2m) * 1e6) AS avg_temp,
       max(temperature_2m) AS max_temp,
       sum(precipitation) AS total_precipitation,
       (sum(dew_point_2m) * 1000000)::DOUBLE / (count(dew_point_2m) * 1e6) AS avg_dew_point_2m,
       (sum(shortwave_radiation) * 1000000)::DOUBLE
           / (count(shortwave_radiation) * 1e6) AS avg_shortwave_radiation,
       (sum(wind_speed_10m) * 1000000)::DOUBLE / (count(wind_speed_10m) * 1e6) AS avg_wind_speed_10m,
       (sum(vapour_pressure_deficit) * 1000000)::DOUBLE
           / (count(vapour_pressure_deficit) * 1e6) AS avg_vapour_pressure_deficit,
       sum(et0_fao_evapotranspiration) AS total_et0_fao_evapotranspiration
FROM hourly_rows
GROUP BY 1, 2, 3, 4
