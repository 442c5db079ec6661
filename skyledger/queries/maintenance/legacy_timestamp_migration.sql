SELECT source_db, id, city, raw_json, ingestion_time, created_at,
       timezone('America/Sao_Paulo', timezone('UTC', ingestion_time)) AS ingestion_local
FROM legacy_payloads
WHERE source_db NOT IN (SELECT source_db FROM legacy_payloads WHERE ingestion_time IS NULL OR created_at IS NULL)
