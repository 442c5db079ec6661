SELECT time_bucket(INTERVAL 15 MINUTES, received_at) AS period_start, count(*) AS calls,
       count(*) FILTER (verdict = 'no_response') AS timeouts,
       count(*) FILTER (verdict = 'http_error') AS http_errors,
       count(*) FILTER (verdict = 'bad_body') AS bad_bodies,
       (timeouts + http_errors + bad_bodies) / calls AS failure_rate,
       sum(elapsed_ms)::DOUBLE / count(elapsed_ms) AS avg_elapsed_ms,
       max(elapsed_ms) AS max_elapsed_ms
FROM judged_calls
GROUP BY 1
