SELECT c.advertiser_id, date_trunc('week', c.log_created)::DATE - 1 AS week, p.name AS publisher, c.device_type,
       sum(c.events)::BIGINT AS events, count(DISTINCT c.install_id_unique1) AS weekly_users,
       c.revenues_usd::DOUBLE AS revenues_usd
FROM log_conversions c
LEFT JOIN publishers p ON p.id = c.install_publisher_id
WHERE c.log_status = 'approved' AND c.debug_mode = 0 AND c.test_profile_id = 0
  AND c.log_type IN ('open', 'event')
  AND c.log_created::DATE BETWEEN DATE '2015-10-01' AND DATE '2015-11-30'
GROUP BY c.advertiser_id, week, c.install_publisher_id, p.name, c.device_type, c.site_id, c.site_event_id,
         c.revenues_usd
