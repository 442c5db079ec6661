SELECT record_time::DATE AS day,
       count(*) FILTER (created_at < TIMESTAMP '2025-03-20') AS rows_before,
       count(*) AS rows_after,
       count(DISTINCT bronze_record_id) AS payloads,
       rows_before <> rows_after AS changed
FROM hourly_rows
GROUP BY 1
