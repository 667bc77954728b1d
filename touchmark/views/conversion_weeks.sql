SELECT log_id, log_created, date_trunc('week', log_created)::DATE - 1 AS week FROM log_conversions
