SELECT log_id, advertiser_id, log_created, log_type, revenues_usd::DOUBLE AS revenues_usd FROM (${is_clean})
