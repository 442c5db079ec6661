SELECT id, coalesce(s.city, r.city) AS city,
       CASE WHEN r.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'changed' END AS status,
       nullif(concat_ws(',',
           CASE WHEN s.city <> r.city THEN 'city' END,
           CASE WHEN s.raw_json <> r.raw_json THEN 'raw_json' END,
           CASE WHEN s.ingestion_time <> r.ingestion_time THEN 'ingestion_time' END,
           CASE WHEN s.created_at <> r.created_at THEN 'created_at' END
       ), '') AS changed_columns
FROM bronze_payloads s
FULL JOIN replica_payloads r USING (id)
WHERE status <> 'changed' OR changed_columns IS NOT NULL
