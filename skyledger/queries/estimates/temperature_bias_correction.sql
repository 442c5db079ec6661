SELECT city, day, (day - ingestion_time::DATE)::INTEGER AS lead_days, avg_temp,
       coalesce(pairs, 0) AS training_pairs,
       round(coalesce(slope, 0) + 1e-12, 10) AS bias_per_day,
       CASE WHEN lead_days >= 1 THEN round(avg_temp - coalesce(slope, 0) * lead_days + 1e-12, 10) ELSE avg_temp END
           AS corrected_avg_temp
FROM gold_daily_current
LEFT JOIN (
    SELECT city, count(*) AS pairs, sum(lead_days * too_warm) / sum(lead_days::DOUBLE * lead_days) AS slope
    FROM verified_days
    WHERE too_warm IS NOT NULL
    GROUP BY 1
) USING (city)
WHERE day IS NOT NULL AND avg_temp IS NOT NULL
