SELECT request_id, timezone('UTC', requested_at) AS asked_at,
       coalesce(list_distinct(cities), []) AS chosen,
       coalesce(start_date, asked_at::DATE - 6) AS period_start,
       coalesce(end_date, asked_at::DATE) AS period_end,
       coalesce(metric, 'avg_temp') AS metric,
       coalesce(hourly_city, list_filter(cities, lambda city: city IS NOT NULL)[1]) AS drill_city,
       coalesce(hourly_day, period_end) AS drill_day
FROM dashboard_requests
