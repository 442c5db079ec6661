WITH covered AS (
    SELECT DISTINCT city, ingestion_time::DATE AS day FROM ingestion_run_ranks
), horizon AS (
    SELECT max(ingestion_time)::DATE AS last_day FROM payloads
), missed AS (
    SELECT city, min(day) + unnest(range(max(last_day) - min(day) + 1))::INTEGER AS day
    FROM covered, horizon
    GROUP BY city
    EXCEPT
    SELECT * FROM covered
)
SELECT city, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS missed_days,
       max(day) = (SELECT last_day FROM horizon) AS ongoing
FROM (SELECT *, day - (row_number() OVER (PARTITION BY city ORDER BY day))::INTEGER AS stretch FROM missed)
GROUP BY city, stretch
