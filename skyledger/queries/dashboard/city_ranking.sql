SELECT request_id, metric,
       (row_number() OVER (
           PARTITION BY request_id ORDER BY round(metric_value::DECIMAL(28, 10), 6) DESC NULLS LAST, city
       ))::INTEGER AS city_rank,
       city, city_label, metric_value
FROM (
    SELECT * FROM city_period_summary
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (
        avg_temp, max_temp, total_precipitation, total_et0_fao_evapotranspiration, avg_wind_speed_10m
    ))
)
JOIN resolved_requests USING (request_id, metric)
