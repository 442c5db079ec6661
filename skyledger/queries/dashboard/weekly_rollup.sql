SELECT ['city_week', 'city', 'week', 'all'][grouping(city, week_start) + 1] AS level, city, week_start,
       count(*) AS city_days,
       round(avg(avg_temp) + 1e-12, 10) AS avg_temp,
       max(max_temp)::DOUBLE AS max_temp,
       coalesce(sum(total_precipitation), 0)::DOUBLE AS total_precipitation,
       coalesce(sum(total_et0_fao_evapotranspiration), 0)::DOUBLE AS total_et0_fao_evapotranspiration,
       round(avg(avg_wind_speed_10m) + 1e-12, 10) AS avg_wind_speed_10m
FROM (SELECT *, date_trunc('week', day)::DATE AS week_start FROM newest_days)
GROUP BY CUBE (city, week_start)
HAVING count(*) > 0
