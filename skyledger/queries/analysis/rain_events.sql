WITH wet AS (
    SELECT city, record_time, precipitation,
           record_time > lag(record_time) OVER (PARTITION BY city ORDER BY record_time) + INTERVAL 6 HOURS
               AS after_pause
    FROM newest_hours
    WHERE precipitation > 0
)
SELECT city, min(record_time) AS start_time, max(record_time) AS end_time, count(*) AS wet_hours,
       sum(precipitation)::DOUBLE AS total_precipitation,
       max(precipitation)::DOUBLE AS peak_precipitation,
       first(record_time ORDER BY precipitation DESC, record_time) AS peak_time
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY city ORDER BY record_time) AS pauses FROM wet)
GROUP BY city, pauses
