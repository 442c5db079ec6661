SELECT 'bronze_payloads' AS relation, 1 AS sync_order, (SELECT count(*) FROM replica_payloads) AS rows_before,
       count(*) AS rows_copied, count(DISTINCT id) AS payloads,
       'id,city,raw_json,ingestion_time,created_at' AS column_names
FROM bronze_payloads
UNION ALL
SELECT relation, sync_order, NULL, count(model), count(DISTINCT bronze_record_id),
       CASE WHEN relation LIKE 'silver%'
            THEN 'bronze_record_id,city,ingestion_time,created_at,record_time,temperature_2m,'
                 || 'relative_humidity_2m,precipitation,dew_point_2m,shortwave_radiation,wind_speed_10m,'
                 || 'vapour_pressure_deficit,et0_fao_evapotranspiration'
            ELSE 'city,bronze_record_id,ingestion_time,day,avg_temp,max_temp,total_precipitation,'
                 || 'avg_dew_point_2m,avg_shortwave_radiation,avg_wind_speed_10m,'
                 || 'avg_vapour_pressure_deficit,total_et0_fao_evapotranspiration' END
FROM (VALUES ('silver_hourly_history', 2), ('silver_hourly_current', 3),
             ('gold_daily_history', 4), ('gold_daily_current', 5)) m(relation, sync_order)
LEFT JOIN model_rows ON model = relation
GROUP BY 1, 2
