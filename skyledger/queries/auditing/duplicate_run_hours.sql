SELECT DISTINCT bronze_record_id, record_time,
       count(*) OVER (PARTITION BY bronze_record_id, record_time) AS total_rows
FROM hourly_rows
QUALIFY total_rows > 1
