SELECT log_id, advertiser_id, log_created, is_reengagement::BIGINT AS is_reengagement, reengagement_id,
       revenues_usd::DOUBLE AS revenues_usd
FROM log_conversions
WHERE is_reengagement = 1 OR reengagement_id IS NOT NULL
