SELECT *
FROM registry_entries
WHERE registry_id IN (SELECT registry_id FROM registry_validation WHERE verdict = 'ok')
