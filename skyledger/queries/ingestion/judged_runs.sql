SELECT r.run_id, r.registry_id, run_date, attempt, timezone('UTC', started_at) AS started_at,
       CASE WHEN count(l.city) = 0 THEN 'bad_config' ELSE coalesce(
           arg_min(coalesce(verdict, 'no_response'), ordinal) FILTER (verdict IS DISTINCT FROM 'accepted'),
           'committed'
       ) END AS outcome,
       arg_min(l.city, ordinal) FILTER (verdict IS DISTINCT FROM 'accepted') AS failed_city,
       nullif(count(l.city), 0)::INTEGER AS cities_expected
FROM fetch_runs r
LEFT JOIN location_registry l ON l.registry_id = r.registry_id
LEFT JOIN judged_calls c ON c.run_id = r.run_id AND c.city = l.city
GROUP BY 1, 2, 3, 4, 5
