SELECT city, city_label, record_time,
       unnest(['temperature_2m', 'relative_humidity_2m', 'precipitation', 'et0_fao_evapotranspiration'])
           AS metric,
       unnest([temperature_2m, relative_humidity_2m, precipitation, et0_fao_evapotranspiration])
           AS metric_value
FROM best_hourly
