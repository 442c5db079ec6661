WITH attempts(attempt, cutoff) AS (
    VALUES (1, TIMESTAMP '2025-03-20'), (2, TIMESTAMP 'infinity')
), hours AS (
    SELECT attempt, bronze_record_id AS id, record_time, count(*) AS copies,
           rank() OVER (PARTITION BY attempt, city ORDER BY ingestion_time DESC, bronze_record_id DESC) = 1
               AS is_current
    FROM hourly_rows
    JOIN attempts ON created_at < cutoff
    GROUP BY attempt, bronze_record_id, city, ingestion_time, record_time
), tested AS (
    SELECT attempt,
           unnest(['bronze_payloads', 'silver_hourly_history', 'silver_hourly_current',
                   'gold_daily_history', 'gold_daily_current']) AS relation,
           -- A null time fails a check of the hourly model and one of the daily model.
           (2 * sign(count(id) FILTER (record_time IS NULL))
            + 2 * sign(count(id) FILTER (record_time IS NULL AND is_current))
            + sign(count(id) FILTER (copies > 1))
            + sign(count(id) FILTER (copies > 1 AND is_current)))::INTEGER AS failed_checks,
           unnest([raw_rows,
                   coalesce(sum(copies), 0),
                   coalesce(sum(copies) FILTER (is_current), 0),
                   count(DISTINCT (id, record_time::DATE)) FILTER (id IS NOT NULL),
                   count(DISTINCT (id, record_time::DATE)) FILTER (is_current)])::BIGINT AS source_rows
    FROM (SELECT attempt, (SELECT count(*) FROM payloads WHERE created_at < cutoff) AS raw_rows FROM attempts)
    LEFT JOIN hours USING (attempt)
    GROUP BY attempt, raw_rows
)
SELECT attempt, relation, failed_checks, failed_checks = 0 AS published, source_rows,
       last_value(if(failed_checks = 0, source_rows, NULL) IGNORE NULLS)
           OVER (PARTITION BY relation ORDER BY attempt) AS replica_rows
FROM tested
