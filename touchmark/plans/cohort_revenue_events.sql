SELECT c.advertiser_id, s.name AS site_name, c.install_created::DATE AS date,
       greatest(c.log_created::DATE - c.install_created::DATE, 1) AS period,
       sum(c.revenues_usd)::DOUBLE AS revenue, sum(c.events)::BIGINT AS events, p.name
FROM log_conversions c
LEFT JOIN sites s ON s.id = c.site_id AND s.advertiser_id = c.advertiser_id
LEFT JOIN publishers p ON p.id = c.install_publisher_id
WHERE c.log_status = 'approved' AND c.debug_mode = 0 AND c.test_profile_id = 0
  AND c.install_created::DATE BETWEEN DATE '2015-10-01' AND DATE '2015-11-30'
  AND c.log_created BETWEEN TIMESTAMP '2015-10-01' AND TIMESTAMP '2015-12-30'
GROUP BY c.advertiser_id, c.site_id, s.name, c.install_publisher_id, p.name, date, period
