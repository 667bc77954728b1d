SELECT advertiser_id, site_id, log_created::DATE AS date, count(DISTINCT install_id_unique1) AS users
FROM log_conversions
GROUP BY ALL
