SELECT day, metric,
       (row_number() OVER (PARTITION BY day, metric ORDER BY metric_value DESC, city))::INTEGER AS city_rank,
       city, city_label, metric_value
FROM daily_series
WHERE metric <> 'avg_temp' AND metric_value IS NOT NULL
QUALIFY city_rank <= 10
