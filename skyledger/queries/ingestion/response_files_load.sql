SELECT run_id, city, verdict, length(body)::INTEGER AS body_chars,
       CASE WHEN verdict = 'accepted'
            THEN coalesce(json_array_length(body, '$.hourly.time'), 0)::INTEGER END AS hours
FROM judged_calls
