SELECT city, day, bronze_record_id,
       row_number() OVER oldest_first AS version_number,
       ingestion_time AS valid_from,
       lead(ingestion_time) OVER oldest_first AS valid_to,
       lead(ingestion_time) OVER oldest_first IS NULL AS is_latest,
       COLUMNS('^(avg|max|total)_')
FROM gold_daily_history
WHERE day IS NOT NULL
WINDOW oldest_first AS (PARTITION BY city, day ORDER BY ingestion_time, bronze_record_id)
