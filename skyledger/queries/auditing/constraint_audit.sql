SELECT source_db, check_name, rows_checked, failures, failures = 0 AS passed
FROM (
    SELECT source_db, count(*) AS rows_checked,
           count(*) - count(id) AS not_null_id,
           count(*) - count(city) AS not_null_city,
           count(*) - count(raw_json) AS not_null_raw_json,
           count(*) - count(ingestion_time) AS not_null_ingestion_time,
           count(*) - count(created_at) AS not_null_created_at,
           count(DISTINCT id) FILTER (copies > 1) AS unique_id,
           count(raw_json) - count(document) AS valid_json
    FROM (SELECT *, count(*) OVER (PARTITION BY source_db, id) AS copies FROM legacy_documents)
    GROUP BY 1
) UNPIVOT (failures FOR check_name IN (COLUMNS(* EXCLUDE (source_db, rows_checked))))
