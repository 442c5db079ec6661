SELECT city, day, ingestion_time,
       bronze_record_id IN (SELECT id FROM continued_payloads WHERE run_id IS NOT NULL) AS streamed,
       COLUMNS('^(avg|max|total)_'),
       (SELECT count(*) FROM daily_rows__of__continued_payloads AS other
        WHERE other.city = shown.city AND other.day IS NOT DISTINCT FROM shown.day) AS versions
FROM gold_daily_current__of__continued_payloads AS shown
