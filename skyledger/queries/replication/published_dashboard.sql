SELECT request_id, (SELECT attempt FROM last_passed_attempt) AS published_attempt, status,
       daily_rows, summary_rows, ranking_rows, card_rows, hourly_rows, coalesce(points, 0) AS hourly_points,
       last_day, last_day_avg_temp, last_day_avg_et0, total_precipitation, avg_wind_speed_10m, last_ingestion_text
FROM dashboard_refresh__of__published_payloads
LEFT JOIN overview_kpis__of__published_payloads USING (request_id)
LEFT JOIN (
    SELECT request_id, count(metric_value) AS points FROM selection_hourly_series__of__published_payloads GROUP BY 1
) USING (request_id)
