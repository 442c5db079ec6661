SELECT * EXCLUDE (row_position)
FROM selection_daily
QUALIFY day = max(day) OVER (PARTITION BY request_id)
