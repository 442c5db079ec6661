SELECT *, failures = 0 AS passed
FROM (
    SELECT m.model, 'not_null' AS check_name,
           unnest(['bronze_record_id', 'city', 'ingestion_time', time_column]) AS column_name,
           unnest([count(r.model) - count(bronze_record_id), count(r.model) - count(city),
                   count(r.model) - count(ingestion_time), count(r.model) - count(day)]) AS failures
    FROM (VALUES ('silver_hourly_history', 'record_time'), ('silver_hourly_current', 'record_time'),
                 ('gold_daily_history', 'day'), ('gold_daily_current', 'day')) m(model, time_column)
    LEFT JOIN model_rows r ON r.model = m.model
    GROUP BY m.model, time_column
    UNION ALL
    SELECT 'silver_hourly_current', 'unique', 'city,record_time', count(*) FROM duplicate_city_hours
    UNION ALL
    SELECT 'silver_hourly_history', 'unique', 'bronze_record_id,record_time', count(*)
    FROM duplicate_run_hours
)
