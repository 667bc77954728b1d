SELECT * FROM log_conversions
