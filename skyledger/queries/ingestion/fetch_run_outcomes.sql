SELECT run_id, registry_id, outcome, failed_city, cities_expected,
       outcome <> 'committed' AND EXISTS (
           SELECT 1 FROM judged_runs retry
           WHERE retry.registry_id = r.registry_id AND retry.run_date = r.run_date
             AND retry.attempt > r.attempt AND retry.outcome = 'committed'
       ) AS recovered
FROM judged_runs r
