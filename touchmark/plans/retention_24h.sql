SELECT c.advertiser_id, c.site_id, s.name AS site_name, c.install_publisher_id, p.name AS publisher_name,
       c.install_created::DATE AS date,
       ceil(greatest(date_sub('hour', c.install_created, c.log_created), 1) / 24)::BIGINT AS period,
       count(DISTINCT c.install_id_unique1) AS retained_users
FROM log_conversions c
LEFT JOIN sites s ON s.id = c.site_id AND s.advertiser_id = c.advertiser_id
LEFT JOIN publishers p ON p.id = c.install_publisher_id
WHERE c.log_status = 'approved' AND c.debug_mode = 0 AND c.test_profile_id = 0
  AND c.log_type IN ('install', 'open')
  AND c.install_created::DATE BETWEEN DATE '2015-10-01' AND DATE '2015-11-30'
  AND c.log_created >= TIMESTAMP '2015-10-01' AND c.log_created < TIMESTAMP '2015-12-30'
GROUP BY c.advertiser_id, c.site_id, s.name, c.package_name, c.install_publisher_id, p.name, date, period
