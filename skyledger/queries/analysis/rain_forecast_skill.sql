SELECT lead_days,
       count(*) FILTER (said_wet AND was_wet) AS hits,
       count(*) FILTER (NOT said_wet AND was_wet) AS misses,
       count(*) FILTER (said_wet AND NOT was_wet) AS false_alarms,
       count(*) FILTER (NOT said_wet AND NOT was_wet) AS correct_dry,
       hits / nullif(hits + misses, 0) AS detection_rate,
       false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM verified_days
WHERE said_wet IS NOT NULL AND was_wet IS NOT NULL
GROUP BY 1
