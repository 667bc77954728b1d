SELECT c.advertiser_id, c.log_created::DATE AS date, s.name AS site_name, c.install_publisher_id,
       p.name AS install_publisher_name,
       count(DISTINCT c.install_id_unique1) AS daily_distinct_users,
       count(DISTINCT c.install_id_unique1) FILTER (c.revenues_usd > 0) AS daily_distinct_paying_users,
       sum(c.revenues_usd)::DOUBLE AS daily_revenue_sum
FROM log_conversions c
LEFT JOIN sites s ON s.id = c.site_id AND s.advertiser_id = c.advertiser_id
LEFT JOIN publishers p ON p.id = c.install_publisher_id
WHERE c.log_status = 'approved' AND c.debug_mode = 0 AND c.test_profile_id = 0
  AND c.log_type IN ('install', 'open', 'event')
  AND c.log_created::DATE BETWEEN DATE '2015-10-01' AND DATE '2015-11-30'
GROUP BY c.advertiser_id, date, c.site_id, s.name, c.install_publisher_id, p.name, c.install_ad_network_id
