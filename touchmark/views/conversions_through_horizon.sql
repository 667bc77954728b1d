SELECT log_id, advertiser_id, log_created, revenues_usd::DOUBLE AS revenues_usd
FROM log_conversions
WHERE log_created BETWEEN TIMESTAMP '2015-10-01' AND TIMESTAMP '2015-12-30'
