-- One row per payload and member of its hourly object other than the time axis.
SELECT id, city, ingestion_time, series, content, units, times
FROM (
    SELECT id, city, ingestion_time,
           unnest(json_keys(raw_json, '$.hourly')) AS series,
           unnest(json_extract(raw_json, '$.hourly.*')) AS content,
           json_extract(raw_json, '$.hourly_units') AS units,
           json_extract_string(raw_json, '$.hourly.time[*]') AS times
    FROM payloads
)
WHERE series <> 'time'
