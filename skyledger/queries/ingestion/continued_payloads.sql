-- The raw table once the logged runs have been appended to the adopted payloads.
SELECT *, NULL::BIGINT AS run_id FROM payloads
UNION ALL BY NAME
SELECT * REPLACE (id + (SELECT coalesce(max(id), 0) FROM payloads) AS id) FROM bronze_ingest
