SELECT log_id, log_created, log_created::DATE AS date, install_created::DATE AS install_date FROM log_conversions
