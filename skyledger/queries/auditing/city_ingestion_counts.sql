SELECT p.city, count(*) AS payloads, count(bronze_record_id) AS runs,
       row_number() OVER (ORDER BY count(*) DESC, p.city) AS payloads_position,
       row_number() OVER (ORDER BY count(bronze_record_id) DESC, p.city) AS runs_position
FROM bronze_payloads p
LEFT JOIN ingestion_run_ranks ON bronze_record_id = id
GROUP BY 1
