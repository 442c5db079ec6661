WITH replayed AS (
    SELECT registry_id, attempt, ordinal, city,
           CASE WHEN http_status IS NULL OR elapsed_ms > 30000 THEN 'no_response'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN json_valid(body) AND NOT regexp_matches(
                    regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
                ) THEN 'accepted'
                ELSE 'bad_body' END AS verdict,
           json_array_length(if(verdict = 'accepted', body, '{}'), '$.hourly.time') AS hours
    FROM (SELECT *, unnest([1, 2]) AS attempt FROM forecast_requests)
    LEFT JOIN service_recordings USING (latitude, longitude, hourly, time_zone, attempt)
    QUALIFY row_number() OVER (PARTITION BY registry_id, attempt, ordinal ORDER BY recording_id DESC) = 1
), tried AS (
    SELECT registry_id, attempt,
           if(count(city) = 0, 'bad_config',
              coalesce(arg_min(verdict, ordinal) FILTER (verdict <> 'accepted'), 'committed')) AS outcome,
           arg_min(city, ordinal) FILTER (verdict <> 'accepted') AS failed_city,
           nullif(count(city), 0)::INTEGER AS cities_expected, coalesce(sum(hours), 0) AS hours
    FROM (SELECT registry_id, unnest([1, 2]) AS attempt FROM registry_configs)
    LEFT JOIN replayed USING (registry_id, attempt)
    GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY attempt, registry_id) AS run_id, registry_id, attempt, outcome, failed_city,
       cities_expected,
       coalesce(lead(outcome) OVER (PARTITION BY registry_id ORDER BY attempt) = 'committed', false) AS recovered,
       if(outcome = 'committed', cities_expected, 0)::BIGINT AS payloads,
       if(outcome = 'committed', hours, 0)::BIGINT AS hours
FROM tried
WHERE attempt = 1
   OR registry_id IN (SELECT registry_id FROM tried WHERE attempt = 1 AND outcome NOT IN ('committed', 'bad_config'))
