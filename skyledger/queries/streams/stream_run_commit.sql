SELECT run_id, registry_id, ingestion_time, count(*) AS payloads,
       sum(length(raw_json))::BIGINT AS payload_chars, max(received_at) AS completed_at
FROM bronze_ingest
JOIN judged_calls USING (run_id, city)
JOIN fetch_runs USING (run_id)
GROUP BY 1, 2, 3
