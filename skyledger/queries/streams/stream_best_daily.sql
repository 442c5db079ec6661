SELECT * FROM best_daily
