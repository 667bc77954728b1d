SELECT DISTINCT c.log_id, c.advertiser_id, c.log_created, c.log_type, s.name AS site_name, m.name AS campaign_name,
       e.name AS site_event_name, coalesce(p.name, 'Organic') AS publisher_name, n.name AS country_name,
       r.name AS region_name, z.latitude, z.longitude, c.revenues_usd::DOUBLE AS revenues_usd
FROM (${is_clean}) c
LEFT JOIN postal_codes z USING (country_code, region_code, postal_code)
LEFT JOIN sites s ON s.id = c.site_id AND s.advertiser_id = c.advertiser_id
LEFT JOIN campaigns m ON m.id = c.campaign_id AND m.advertiser_id = c.advertiser_id
LEFT JOIN site_events e ON e.id = c.site_event_id AND e.advertiser_id = c.advertiser_id
LEFT JOIN publishers p
       ON p.id = if(c.reengagement_publisher_id > 0, c.reengagement_publisher_id, c.install_publisher_id)
LEFT JOIN countries n ON n.code = c.country_code
LEFT JOIN regions r ON r.code = c.region_code
WHERE c.advertiser_id IS NOT NULL
