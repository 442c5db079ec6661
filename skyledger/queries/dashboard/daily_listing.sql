SELECT row_number() OVER (ORDER BY ingestion_time DESC, day DESC NULLS FIRST, city) AS row_position,
       city, ingestion_time, day, avg_temp, max_temp, total_precipitation, total_et0_fao_evapotranspiration
FROM gold_daily_current
