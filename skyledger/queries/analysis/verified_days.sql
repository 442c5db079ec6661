-- Each forecast of a later day beside the version collected on or after that day.
SELECT city, (day - h.ingestion_time::DATE)::INTEGER AS lead_days,
       h.avg_temp - f.avg_temp AS too_warm,
       h.total_precipitation >= 1 AS said_wet,
       f.total_precipitation >= 1 AS was_wet
FROM daily_rows h
JOIN newest_days f USING (city, day)
WHERE day > h.ingestion_time::DATE AND day <= f.ingestion_time::DATE
