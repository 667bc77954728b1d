SELECT log_id, advertiser_id, log_created, revenues_usd::DOUBLE AS revenues_usd
FROM log_conversions
WHERE log_created::DATE BETWEEN DATE '2015-10-01' AND DATE '2015-11-30'
