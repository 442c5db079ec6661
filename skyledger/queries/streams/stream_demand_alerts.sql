SELECT city, day,
       first(bronze_record_id ORDER BY ingestion_time, bronze_record_id) FILTER (et0 > 5) AS raised_by,
       min(ingestion_time) FILTER (et0 > 5) AS raised_at,
       count(*) FILTER (et0 > 5) AS high_versions,
       max(et0)::DOUBLE AS peak_et0,
       last(et0 ORDER BY ingestion_time, bronze_record_id)::DOUBLE AS latest_et0,
       CASE WHEN latest_et0 > 5 THEN 'active' ELSE 'withdrawn' END AS status
FROM (SELECT *, total_et0_fao_evapotranspiration AS et0 FROM daily_rows WHERE day IS NOT NULL)
GROUP BY 1, 2
HAVING high_versions > 0
