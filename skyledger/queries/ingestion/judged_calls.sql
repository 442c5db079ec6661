-- DuckDB accepts NaN, Infinity and trailing commas, so those are looked for outside the strings.
SELECT DISTINCT run_id, city, body, timezone('UTC', received_at) AS received_at, elapsed_ms,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_valid(body) AND NOT regexp_matches(
                regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
            ) THEN 'accepted'
            ELSE 'bad_body' END AS verdict
FROM api_responses
