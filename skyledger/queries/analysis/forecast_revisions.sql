WITH chain AS (
    SELECT city, bronze_record_id,
           lead(bronze_record_id) OVER (PARTITION BY city ORDER BY version_rank) AS previous_id
    FROM ingestion_run_ranks
    QUALIFY previous_id IS NOT NULL
), hours AS (
    SELECT * FROM hourly_rows
    QUALIFY seat = max(seat) OVER (PARTITION BY bronze_record_id, record_time)
), changes AS (
    SELECT c.bronze_record_id, later.record_time,
           later.temperature_2m - earlier.temperature_2m AS warmer,
           later.precipitation - earlier.precipitation AS wetter
    FROM chain c
    JOIN hours later ON later.bronze_record_id = c.bronze_record_id
    JOIN hours earlier ON earlier.bronze_record_id = c.previous_id AND earlier.record_time = later.record_time
)
SELECT city, bronze_record_id, previous_id, count(record_time) AS shared_hours,
       (sum(warmer) * 1000000)::DOUBLE / (count(warmer) * 1e6) AS mean_temp_change,
       max(abs(warmer))::DOUBLE AS max_abs_temp_change,
       sum(wetter)::DOUBLE AS precipitation_change
FROM chain
LEFT JOIN changes USING (bronze_record_id)
GROUP BY 1, 2, 3
