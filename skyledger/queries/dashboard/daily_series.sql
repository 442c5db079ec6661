SELECT city, city_label, day,
       unnest(['avg_temp', 'max_temp', 'total_precipitation', 'total_et0_fao_evapotranspiration']) AS metric,
       unnest([avg_temp, max_temp, total_precipitation, total_et0_fao_evapotranspiration]) AS metric_value,
       (row_number() OVER (PARTITION BY city ORDER BY day))::INTEGER AS point_number
FROM best_daily
