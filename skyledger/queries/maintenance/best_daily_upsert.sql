SELECT city, bronze_record_id, ingestion_time, day, COLUMNS('^(avg|max|total)_')::DOUBLE,
       CASE WHEN in_first_load THEN 'kept'
            WHEN bool_or(in_first_load) OVER (PARTITION BY city, day) THEN 'updated'
            ELSE 'inserted' END AS action
FROM daily_rows
JOIN (SELECT id, created_at < TIMESTAMP '2025-03-20' AS in_first_load FROM payloads) ON id = bronze_record_id
WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, day ORDER BY ingestion_time DESC, bronze_record_id DESC) = 1
