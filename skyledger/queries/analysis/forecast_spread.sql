SELECT city, day, count(*) AS versions,
       min(max_temp)::DOUBLE AS lowest_max_temp,
       median(max_temp::DECIMAL(19, 7))::DOUBLE AS median_max_temp,
       max(max_temp)::DOUBLE AS highest_max_temp,
       count(*) FILTER (total_precipitation >= 1) / nullif(count(total_precipitation), 0) AS wet_share
FROM daily_rows
WHERE day IS NOT NULL
GROUP BY 1, 2
