SELECT row_number() OVER (ORDER BY started_at, run_id, ordinal) AS id, run_id, city, body AS raw_json,
       started_at AS ingestion_time, started_at AS created_at
FROM judged_runs
JOIN location_registry USING (registry_id)
JOIN judged_calls USING (run_id, city)
WHERE outcome = 'committed'
