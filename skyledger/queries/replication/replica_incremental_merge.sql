SELECT id,
       CASE status WHEN 'missing' THEN 'inserted' WHEN 'extra' THEN 'deleted' WHEN 'changed' THEN 'updated'
                   ELSE 'unchanged' END AS action,
       p.city, ingestion_time, created_at, length(raw_json)::INTEGER AS payload_chars
FROM payloads p
FULL JOIN replica_reconcile USING (id)
