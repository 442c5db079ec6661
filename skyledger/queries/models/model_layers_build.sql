SELECT model, city, count(*) AS row_count, count(DISTINCT bronze_record_id) AS payloads,
       min(day) AS first_day, max(day) AS last_day
FROM model_rows
GROUP BY 1, 2
