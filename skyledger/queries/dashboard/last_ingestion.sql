SELECT max(ingestion_time) AS last_ingestion_time,
       coalesce(
           strftime(timezone('America/Sao_Paulo', timezone('UTC', max(ingestion_time))), '%d/%m/%Y %H:%M'), '—'
       ) AS last_ingestion_text
FROM ingestion_run_ranks
