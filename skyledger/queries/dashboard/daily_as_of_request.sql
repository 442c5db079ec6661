SELECT request_id, s.city, s.day, v.bronze_record_id, v.avg_temp, v.max_temp, v.total_precipitation,
       v.total_et0_fao_evapotranspiration, v.bronze_record_id <> s.bronze_record_id AS superseded
FROM selected_days s
JOIN gold_daily_history v USING (city, day)
JOIN payloads p ON p.id = v.bronze_record_id AND p.created_at <= asked_at
QUALIFY row_number() OVER (
    PARTITION BY request_id, s.city, s.day ORDER BY v.ingestion_time DESC, v.bronze_record_id DESC
) = 1
