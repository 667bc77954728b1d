SELECT log_id, advertiser_id, log_created, install_created, revenues_usd::DOUBLE AS revenues_usd
FROM log_conversions
WHERE install_created::DATE BETWEEN DATE '2015-10-01' AND DATE '2015-11-30'
  AND log_created >= TIMESTAMP '2015-10-01' AND log_created < TIMESTAMP '2015-12-30'
