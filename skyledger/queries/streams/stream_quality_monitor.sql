SELECT ingestion_time::DATE AS ingestion_date, count(DISTINCT id) AS payloads,
       count(*) FILTER (copies IS NULL) AS empty_payloads,
       coalesce(sum(copies), 0)::BIGINT AS hourly_rows,
       coalesce(sum(copies) FILTER (record_time IS NULL), 0)::BIGINT AS null_times,
       count(*) FILTER (copies > 1) AS repeated_hours,
       null_times = 0 AND repeated_hours = 0 AS passed
FROM payloads
LEFT JOIN (
    SELECT bronze_record_id, record_time, count(*) AS copies FROM hourly_rows GROUP BY 1, 2
) ON bronze_record_id = id
GROUP BY 1
