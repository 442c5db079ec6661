SELECT city, day, d.total_precipitation::DOUBLE AS daily_rule_rain, rain::DOUBLE AS hourly_rule_rain,
       c.total_precipitation AS current_rule_rain, payloads_mixed,
       c.bronze_record_id IS NOT NULL AS in_current,
       d.total_precipitation IS DISTINCT FROM rain AS rules_differ
FROM newest_days d
JOIN (
    SELECT city, record_time::DATE AS day, sum(precipitation) AS rain,
           count(DISTINCT bronze_record_id) AS payloads_mixed
    FROM newest_hours
    GROUP BY 1, 2
) USING (city, day)
LEFT JOIN gold_daily_current c USING (city, day)
