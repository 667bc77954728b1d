SELECT log_id, log_created, date_trunc('month', log_created)::DATE AS month FROM log_conversions
