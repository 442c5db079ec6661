SELECT city, count(*) FILTER (was_there) AS payloads_before, count(*) FILTER (NOT was_there) AS payloads_added,
       coalesce(list_unique(flatten(list(days) FILTER (was_there))), 0)::BIGINT AS days_before,
       list_unique(flatten(list(days)))::BIGINT AS days_after,
       min(list_min(days)) AS first_day
FROM (
    SELECT city, was_there, json_extract_string(raw_json, '$.hourly.time[*]')::TIMESTAMP[]::DATE[] AS days
    FROM (
        SELECT city, ingestion_time, raw_json, true AS was_there FROM payloads
        UNION ALL
        (SELECT city, ingestion_time, raw_json, false FROM judged_legacy WHERE verdict = 'ok'
         EXCEPT
         SELECT city, ingestion_time, raw_json, false FROM payloads)
    )
)
GROUP BY city
