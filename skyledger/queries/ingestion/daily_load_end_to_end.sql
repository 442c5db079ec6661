WITH dates AS (
    SELECT run_date, count(*) FILTER (outcome = 'committed') AS runs_committed,
           count(*) FILTER (outcome <> 'committed') AS runs_failed
    FROM judged_runs
    GROUP BY 1
), loaded AS (
    SELECT d.run_date, id, city, ingestion_time, json_extract_string(raw_json, '$.hourly.time[*]') AS times
    FROM bronze_ingest
    JOIN fetch_runs r USING (run_id)
    JOIN dates d ON r.run_date <= d.run_date
), hours AS (
    SELECT run_date, id, record_time, count(*) AS copies,
           rank() OVER (PARTITION BY run_date, city ORDER BY ingestion_time DESC, id DESC) = 1 AS is_current
    FROM (SELECT run_date, id, city, ingestion_time, unnest(times)::TIMESTAMP AS record_time FROM loaded)
    GROUP BY run_date, id, city, ingestion_time, record_time
), tested AS (
    SELECT d.run_date, runs_committed, runs_failed,
           (SELECT count(*) FROM loaded WHERE loaded.run_date = d.run_date) AS bronze_rows,
           coalesce(sum(copies), 0)::BIGINT AS hourly_history_rows,
           coalesce(sum(copies) FILTER (is_current), 0)::BIGINT AS hourly_current_rows,
           count(DISTINCT (id, record_time::DATE)) FILTER (id IS NOT NULL) AS daily_history_rows,
           count(DISTINCT (id, record_time::DATE)) FILTER (is_current) AS daily_current_rows,
           -- A null time fails a check of the hourly model and one of the daily model.
           (2 * sign(count(id) FILTER (record_time IS NULL))
            + 2 * sign(count(id) FILTER (record_time IS NULL AND is_current))
            + sign(count(id) FILTER (copies > 1))
            + sign(count(id) FILTER (copies > 1 AND is_current)))::INTEGER AS failed_checks
    FROM dates d
    LEFT JOIN hours USING (run_date)
    GROUP BY 1, 2, 3
)
SELECT *, failed_checks = 0 AS published,
       max(if(failed_checks = 0, bronze_rows, 0)) OVER (ORDER BY run_date) AS replica_bronze_rows
FROM tested
