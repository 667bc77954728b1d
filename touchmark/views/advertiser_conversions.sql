SELECT log_id, advertiser_id, log_created, site_id, revenues_usd::DOUBLE AS revenues_usd
FROM log_conversions
WHERE advertiser_id = (
    SELECT advertiser_id FROM log_conversions GROUP BY ALL ORDER BY count(advertiser_id) DESC, advertiser_id LIMIT 1
)
