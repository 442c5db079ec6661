SELECT d.*, hours
FROM gold_daily_history d
JOIN (SELECT bronze_record_id, record_time::DATE AS day, count(*) AS hours FROM hourly_rows GROUP BY 1, 2) h
    ON h.bronze_record_id = d.bronze_record_id AND h.day IS NOT DISTINCT FROM d.day
