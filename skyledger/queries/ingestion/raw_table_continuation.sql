SELECT city, day, bronze_record_id, run_id, ingestion_time, COLUMNS('^(avg|max|total)_')::DOUBLE,
       versions, hours AS hourly_rows, coalesce(is_held, false) AS is_current
FROM newest_days__of__continued_payloads
JOIN (SELECT id AS bronze_record_id, run_id FROM continued_payloads) USING (bronze_record_id)
JOIN (SELECT city, day, count(*) AS versions FROM daily_rows__of__continued_payloads GROUP BY 1, 2) USING (city, day)
JOIN (
    SELECT city, record_time::DATE AS day, count(*) AS hours FROM hourly_rows__of__continued_payloads GROUP BY 1, 2
) USING (city, day)
LEFT JOIN (SELECT city, day, true AS is_held FROM gold_daily_current__of__continued_payloads) USING (city, day)
