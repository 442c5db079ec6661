SELECT request_id, asked_at, period_start, period_end, unnest(chosen) AS city
FROM resolved_requests
