SELECT *, CASE WHEN hours_won > 0 OR is_current THEN 'live' ELSE 'archive' END AS tier
FROM (
    SELECT id, city,
           (SELECT count(*) FROM newest_hours WHERE bronze_record_id = id) AS hours_won,
           (SELECT count(*) FROM newest_days WHERE bronze_record_id = id) AS days_won,
           id IN (SELECT bronze_record_id FROM ingestion_run_ranks WHERE is_current) AS is_current
    FROM bronze_payloads
)
