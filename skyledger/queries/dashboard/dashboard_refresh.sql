SELECT request_id,
       CASE WHEN len(chosen) = 0 THEN 'no_cities'
            WHEN request_id NOT IN (SELECT request_id FROM selection_daily) THEN 'no_data'
            ELSE 'ok' END AS status,
       len(chosen)::INTEGER AS selected_cities, period_start, period_end,
       (SELECT count(*) FROM selection_daily p WHERE p.request_id = r.request_id) AS daily_rows,
       (SELECT count(*) FROM overview_kpis p WHERE p.request_id = r.request_id) AS overview_rows,
       (SELECT count(*) FROM city_period_summary p WHERE p.request_id = r.request_id) AS summary_rows,
       (SELECT count(*) FROM city_ranking p WHERE p.request_id = r.request_id) AS ranking_rows,
       (SELECT count(*) FROM city_cards p WHERE p.request_id = r.request_id) AS card_rows,
       (SELECT count(*) FROM hourly_report p WHERE p.request_id = r.request_id) AS hourly_rows,
       (SELECT last_ingestion_text FROM last_ingestion) AS last_ingestion_text
FROM resolved_requests r
