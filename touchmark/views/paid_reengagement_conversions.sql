SELECT log_id, advertiser_id, log_created, reengagement_publisher_id, revenues_usd::DOUBLE AS revenues_usd
FROM log_conversions
WHERE reengagement_publisher_id > 0
