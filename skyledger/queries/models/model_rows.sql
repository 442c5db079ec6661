-- The key columns of every row of the four models.
SELECT 'silver_hourly_history' AS model, bronze_record_id, city, ingestion_time, record_time::DATE AS day
FROM silver_hourly_history
UNION ALL
SELECT 'silver_hourly_current', bronze_record_id, city, ingestion_time, record_time::DATE
FROM silver_hourly_current
UNION ALL
SELECT 'gold_daily_history', bronze_record_id, city, ingestion_time, day FROM gold_daily_history
UNION ALL
SELECT 'gold_daily_current', bronze_record_id, city, ingestion_time, day FROM gold_daily_current
