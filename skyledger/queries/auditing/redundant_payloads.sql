SELECT city, bronze_record_id,
       first_value(bronze_record_id) OVER (PARTITION BY city, content ORDER BY ingestion_time, bronze_record_id)
           AS original_id,
       count(*) OVER (PARTITION BY city, content) AS copies
FROM (
    SELECT city, bronze_record_id, ingestion_time,
           list_sort(list((record_time, temperature_2m, relative_humidity_2m, precipitation, dew_point_2m,
                           shortwave_radiation, wind_speed_10m, vapour_pressure_deficit,
                           et0_fao_evapotranspiration))) AS content
    FROM hourly_rows
    GROUP BY 1, 2, 3
)
QUALIFY bronze_record_id <> original_id
