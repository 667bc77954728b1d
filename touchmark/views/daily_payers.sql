SELECT advertiser_id, site_id, log_created::DATE AS date,
       count(DISTINCT install_id_unique1) FILTER (revenues_usd > 0) AS payers
FROM log_conversions
GROUP BY ALL
