SELECT city, record_time, total_rows
FROM duplicate_run_hours
JOIN ingestion_run_ranks USING (bronze_record_id)
WHERE is_current
