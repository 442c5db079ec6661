SELECT metric,
       row_number() OVER (
           PARTITION BY metric ORDER BY round(metric_value::DECIMAL(28, 10), 6) DESC NULLS LAST, city
       ) AS city_rank,
       city, coalesce(city_label, city) AS city_label, metric_value
FROM (
    SELECT city,
           unnest(['avg_temp', 'max_temp', 'total_precipitation', 'total_et0_fao_evapotranspiration',
                   'avg_wind_speed_10m']) AS metric,
           unnest([round(avg(avg_temp) + 1e-12, 10), max(max_temp)::DOUBLE,
                   coalesce(sum(total_precipitation), 0)::DOUBLE,
                   coalesce(sum(total_et0_fao_evapotranspiration), 0)::DOUBLE,
                   round(avg(avg_wind_speed_10m) + 1e-12, 10)]) AS metric_value
    FROM newest_days
    GROUP BY city
)
LEFT JOIN city_labels USING (city)
