SELECT max(attempt) AS attempt, max(cutoff) AS cutoff
FROM (VALUES (1, TIMESTAMP '2025-03-20'), (2, TIMESTAMP 'infinity')) attempts(attempt, cutoff)
WHERE NOT EXISTS (SELECT 1 FROM payloads WHERE created_at < cutoff AND id NOT IN (SELECT id FROM sound_payloads))
