SELECT c.advertiser_id, c.log_created::DATE AS date, c.site_id, s.name AS site_name,
       c.install_publisher_id, p.name AS install_publisher_name, c.install_ad_network_id,
       count(DISTINCT c.install_id_unique1) AS distinct_users,
       count(DISTINCT c.install_id_unique1) FILTER (c.revenues_usd > 0) AS distinct_paying_users,
       sum(c.revenues_usd)::DOUBLE AS revenues
FROM log_conversions c
LEFT JOIN sites s ON s.id = c.site_id AND s.advertiser_id = c.advertiser_id
LEFT JOIN publishers p ON p.id = c.install_publisher_id
WHERE c.log_status = 'approved' AND c.debug_mode = 0 AND c.test_profile_id = 0
  AND c.log_type IN ('install', 'open', 'event')
  AND c.log_created::DATE BETWEEN DATE '2015-10-31' AND DATE '2015-11-30'
GROUP BY ALL
