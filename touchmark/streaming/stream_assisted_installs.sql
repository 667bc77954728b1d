SELECT DISTINCT l.conversion_id, l.publisher_id, l.attributed_publisher_id, c.advertiser_id, c.log_created,
       (l.attributed_publisher_id > 0 AND l.publisher_id <> l.attributed_publisher_id) IS TRUE AS is_assist
FROM log_attributions l
JOIN log_conversions c ON c.log_id = l.conversion_id AND c.advertiser_id = l.advertiser_id
WHERE l.conversion_type = 'install' AND c.log_status = 'approved' AND c.debug_mode = 0 AND c.is_reengagement = 0
  AND c.log_created BETWEEN l.conversion_created - INTERVAL 24 HOUR AND l.conversion_created + INTERVAL 24 HOUR
