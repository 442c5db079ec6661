WITH RECURSIVE wet AS (
    SELECT city, day, row_number() OVER (ORDER BY day, city) AS node
    FROM newest_days
    WHERE total_precipitation >= 1
), links AS (
    SELECT a.node, b.node AS other FROM wet a JOIN wet b ON a.city = b.city AND abs(a.day - b.day) = 1
    UNION ALL
    SELECT a.node, b.node
    FROM wet a
    JOIN neighbour_pairs USING (city)
    JOIN wet b ON b.city = neighbour AND b.day = a.day
), reached AS (
    SELECT node AS origin, node FROM wet WHERE node NOT IN (SELECT node FROM links WHERE other < node)
    UNION
    SELECT origin, other FROM reached JOIN links USING (node) WHERE other > origin
)
SELECT city, day, min(day) OVER whole AS system_day, arg_min(city, node) OVER whole AS system_city,
       count(*) OVER whole AS system_city_days, count(DISTINCT city) OVER whole AS system_cities,
       max(day) OVER whole AS system_last_day
FROM wet
JOIN (SELECT node, min(origin) AS origin FROM reached GROUP BY node) USING (node)
WINDOW whole AS (PARTITION BY origin)
