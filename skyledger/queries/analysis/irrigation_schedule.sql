WITH RECURSIVE losses AS (
    SELECT city, day, row_number() OVER (PARTITION BY city ORDER BY day) AS step,
           coalesce(total_et0_fao_evapotranspiration, 0) - coalesce(total_precipitation, 0) AS loss
    FROM newest_days
), needs AS (
    SELECT city, day, step, greatest(loss, 0) AS need FROM losses WHERE step = 1
    UNION ALL
    SELECT l.city, l.day, l.step, greatest(if(need > 25, 0, need) + loss, 0)
    FROM needs n
    JOIN losses l ON l.city = n.city AND l.step = n.step + 1
)
SELECT city, day, if(need > 25, 0, need)::DOUBLE AS deficit_mm, if(need > 25, need, 0)::DOUBLE AS irrigation_mm,
       (count(*) FILTER (need > 25) OVER (PARTITION BY city ORDER BY day))::INTEGER AS irrigations_to_date
FROM needs
