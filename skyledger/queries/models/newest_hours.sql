SELECT *
FROM hourly_rows
WHERE record_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city, record_time ORDER BY ingestion_time DESC, bronze_record_id DESC, seat DESC
) = 1
