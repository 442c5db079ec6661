SELECT *
FROM daily_rows
WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, day ORDER BY ingestion_time DESC, bronze_record_id DESC) = 1
