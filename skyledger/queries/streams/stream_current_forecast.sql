SELECT * FROM silver_hourly_current
