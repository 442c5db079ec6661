SELECT source_db, id, city, verdict, CASE WHEN verdict = 'ok' THEN len(times)::INTEGER END AS hours
FROM judged_legacy
