SELECT city, measure, count(*) AS total_rows, count(*) - count(reading) AS null_values,
       count(*) FILTER (
           CASE WHEN measure IN ('temperature_2m', 'dew_point_2m') THEN reading NOT BETWEEN -90 AND 60
                WHEN measure = 'relative_humidity_2m' THEN reading NOT BETWEEN 0 AND 100
                ELSE reading < 0 END
       ) AS implausible,
       min(reading) AS min_value, max(reading) AS max_value
FROM silver_hourly_history
UNPIVOT INCLUDE NULLS (reading FOR measure IN (
    COLUMNS(* EXCLUDE (bronze_record_id, city, ingestion_time, created_at, record_time))
))
GROUP BY 1, 2
