SELECT log_id, reengagement_publisher_id, if(reengagement_publisher_id > 0, 'reengagement', 'install') AS credited_for
FROM log_conversions
