-- The payloads without a null or repeated hour.
SELECT *
FROM payloads
WHERE id NOT IN (
    SELECT bronze_record_id FROM hourly_rows GROUP BY 1, record_time HAVING record_time IS NULL OR count(*) > 1
)
