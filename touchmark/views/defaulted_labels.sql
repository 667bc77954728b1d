SELECT log_id, coalesce(device_type, 'Unknown') AS device_type, coalesce(device_carrier, 'Unknown') AS device_carrier,
       coalesce(reengagement_interval_day, 0)::BIGINT AS reengagement_interval_day
FROM log_conversions
