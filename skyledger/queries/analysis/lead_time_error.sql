SELECT measure, lead_days, count(*) AS pairs,
       (sum(miss) * 1000000)::DOUBLE / (count(*) * 1e6) AS bias,
       (sum(abs(miss)) * 1000000)::DOUBLE / (count(*) * 1e6) AS mae,
       round(sqrt(avg(miss::DOUBLE * miss::DOUBLE)) + 1e-12, 10) AS rmse
FROM (
    SELECT (h.record_time::DATE - h.ingestion_time::DATE)::INTEGER AS lead_days,
           unnest(['temperature_2m', 'relative_humidity_2m', 'precipitation', 'et0_fao_evapotranspiration'])
               AS measure,
           unnest([h.temperature_2m - f.temperature_2m, h.relative_humidity_2m - f.relative_humidity_2m,
                   h.precipitation - f.precipitation,
                   h.et0_fao_evapotranspiration - f.et0_fao_evapotranspiration]) AS miss
    FROM hourly_rows h
    JOIN newest_hours f USING (city, record_time)
    WHERE h.record_time::DATE > h.ingestion_time::DATE AND f.record_time::DATE <= f.ingestion_time::DATE
)
WHERE miss IS NOT NULL
GROUP BY 1, 2
