SELECT l.advertiser_id, s.name AS site_name, toucher.name AS publisher_name,
       winner.name AS attributed_publisher_name, l.conversion_created::DATE AS date,
       l.is_nonwindowed_attribution = 1 AS is_nonwindowed_attribution,
       (l.attributed_publisher_id > 0 AND l.publisher_id <> l.attributed_publisher_id) IS TRUE AS is_assist,
       count(*) AS installs
FROM log_attributions l
JOIN log_conversions c ON c.log_id = l.conversion_id AND c.advertiser_id = l.advertiser_id
LEFT JOIN sites s ON s.id = l.site_id AND s.advertiser_id = l.advertiser_id
LEFT JOIN publishers toucher ON toucher.id = l.publisher_id
LEFT JOIN publishers winner ON winner.id = l.attributed_publisher_id
WHERE l.conversion_type = 'install' AND c.log_status = 'approved' AND c.debug_mode = 0 AND c.is_reengagement = 0
  AND l.conversion_created::DATE BETWEEN DATE '2015-10-01' AND DATE '2015-11-30'
  AND c.log_created::DATE BETWEEN DATE '2015-10-01' AND DATE '2015-11-30'
GROUP BY l.advertiser_id, l.site_id, s.name, l.publisher_id, toucher.name, l.attributed_publisher_id, winner.name,
         date, l.is_nonwindowed_attribution
