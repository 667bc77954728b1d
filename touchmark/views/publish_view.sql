SELECT * FROM (${daily_counters})
