SELECT city, day, old_record_id, bronze_record_id, COLUMNS('^(avg|max|total)_')::DOUBLE,
       CASE WHEN bronze_record_id IS NULL THEN 'lost'
            WHEN bronze_record_id = old_record_id THEN 'kept'
            ELSE 'restored' END AS action,
       coalesce(is_held, false) AS is_current
FROM (SELECT city, day, bronze_record_id AS old_record_id FROM newest_days)
LEFT JOIN newest_days__of__sound_payloads USING (city, day)
LEFT JOIN (SELECT city, day, true AS is_held FROM gold_daily_current__of__sound_payloads) USING (city, day)
