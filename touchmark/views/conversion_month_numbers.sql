SELECT log_id, log_created, strftime(log_created, '%Y%m')::BIGINT AS year_month FROM log_conversions
