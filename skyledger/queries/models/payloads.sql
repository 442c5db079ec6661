-- The raw table with its instants as UTC wall clocks, so that no session setting matters.
SELECT id, city, raw_json,
       timezone('UTC', ingestion_time) AS ingestion_time,
       timezone('UTC', created_at) AS created_at
FROM bronze_payloads
