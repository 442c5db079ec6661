SELECT request_id, hours.*
FROM resolved_requests
JOIN newest_hours AS hours ON city = drill_city AND record_time::DATE = drill_day
WHERE list_contains(chosen, drill_city) AND drill_day BETWEEN period_start AND period_end
