WITH whole_hours AS (
    SELECT city, record_time, temperature_2m AS reading
    FROM newest_hours
    WHERE record_time = date_trunc('hour', record_time)
), axis AS (
    SELECT city, unnest(generate_series(min(record_time), max(record_time), INTERVAL 1 HOUR)) AS record_time
    FROM whole_hours
    GROUP BY city
), bracketed AS (
    SELECT a.city, a.record_time, earlier.reading AS from_value, later.reading AS to_value,
           date_diff('hour', earlier.record_time, a.record_time) AS gone,
           date_diff('hour', earlier.record_time, later.record_time) AS span
    FROM axis a
    ASOF LEFT JOIN (SELECT * FROM whole_hours WHERE reading IS NOT NULL) earlier
        ON earlier.city = a.city AND earlier.record_time <= a.record_time
    ASOF LEFT JOIN (SELECT * FROM whole_hours WHERE reading IS NOT NULL) later
        ON later.city = a.city AND later.record_time >= a.record_time
)
SELECT city, record_time,
       CASE WHEN span = 0 THEN from_value::DOUBLE
            WHEN span <= 6
                THEN ((from_value * (span - gone) + to_value * gone) * 1000000)::DOUBLE / (span * 1e6)
       END AS temperature_2m,
       CASE WHEN span = 0 THEN 'given' WHEN span <= 6 THEN 'interpolated' ELSE 'missing' END AS status
FROM bracketed
