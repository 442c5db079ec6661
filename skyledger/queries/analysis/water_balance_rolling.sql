SELECT city, day, net::DOUBLE AS balance,
       (sum(net) OVER seven_days)::DOUBLE AS balance_7d,
       (count(net) OVER seven_days)::INTEGER AS days_7d,
       (sum(net) OVER (PARTITION BY city ORDER BY day))::DOUBLE AS balance_to_date
FROM (SELECT city, day, total_precipitation - total_et0_fao_evapotranspiration AS net FROM newest_days)
WINDOW seven_days AS (PARTITION BY city ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
