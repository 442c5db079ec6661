SELECT city, record_time::DATE AS day, count(*) AS hours,
       min(temperature_2m)::DOUBLE AS min_temp,
       max(temperature_2m)::DOUBLE AS max_temp,
       coalesce(sum(precipitation), 0)::DOUBLE AS total_precipitation,
       (sum(relative_humidity_2m) * 1000000)::DOUBLE / (count(relative_humidity_2m) * 1e6) AS avg_humidity
FROM newest_hours
GROUP BY 1, 2
