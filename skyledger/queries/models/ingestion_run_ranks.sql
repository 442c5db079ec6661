SELECT city, bronze_record_id, ingestion_time, count(*) AS hours,
       row_number() OVER newest_first AS version_rank,
       row_number() OVER newest_first = 1 AS is_current
FROM hourly_rows
GROUP BY 1, 2, 3
WINDOW newest_first AS (PARTITION BY city ORDER BY ingestion_time DESC, bronze_record_id DESC)
