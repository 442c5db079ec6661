SELECT * FROM payloads WHERE created_at < (SELECT cutoff FROM last_passed_attempt)
