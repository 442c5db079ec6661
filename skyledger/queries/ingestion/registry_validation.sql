SELECT registry_id,
       CASE WHEN coalesce(cities_json, '') = '' THEN 'missing_cities'
            WHEN document IS NULL THEN 'bad_json'
            WHEN cities IS NULL THEN 'not_object'
            WHEN offending_city IS NOT NULL THEN 'bad_city'
            WHEN coalesce(hourly_params, '') = '' OR coalesce(time_zone, '') = '' THEN 'missing_setting'
            ELSE 'ok' END AS verdict,
       offending_city,
       CASE WHEN verdict = 'ok' THEN cities::INTEGER END AS city_count
FROM registry_documents
LEFT JOIN (
    SELECT registry_id, count(*) AS cities,
           arg_min(city, ordinal) FILTER (lat IS NULL OR lon IS NULL) AS offending_city
    FROM registry_entries
    GROUP BY 1
) USING (registry_id)
