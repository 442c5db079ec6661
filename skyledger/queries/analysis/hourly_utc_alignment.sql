SELECT h.city, record_time,
       record_time - to_seconds(CASE WHEN abs(utc_offset) <= 86400 THEN utc_offset END) AS record_instant,
       (epoch_us(record_instant) - epoch_us(ingestion_time)) / 3.6e9 AS lead_hours,
       temperature_2m, precipitation
FROM best_hourly h
JOIN (
    SELECT id, ingestion_time,
           CASE WHEN json_type(raw_json, '$.utc_offset_seconds') IN ('BIGINT', 'UBIGINT')
                THEN (raw_json ->> '$.utc_offset_seconds')::DOUBLE END AS utc_offset
    FROM payloads
) ON id = bronze_record_id
