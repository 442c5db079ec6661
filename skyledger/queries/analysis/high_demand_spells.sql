SELECT city, min(day) AS start_day, max(day) AS end_day, count(*)::INTEGER AS days,
       sum(total_et0_fao_evapotranspiration)::DOUBLE AS total_et0,
       max(total_et0_fao_evapotranspiration)::DOUBLE AS peak_et0,
       coalesce(sum(total_precipitation), 0)::DOUBLE AS total_precipitation
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY city ORDER BY day))::INTEGER AS spell
    FROM newest_days
    WHERE total_et0_fao_evapotranspiration > 5
)
GROUP BY city, spell
