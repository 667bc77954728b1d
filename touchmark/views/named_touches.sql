SELECT t.advertiser_id, t.log_created, s.name AS site_name, m.name AS campaign_name, p.name AS publisher_name, t.clicks
FROM log_attributables t
LEFT JOIN sites s ON s.id = t.site_id AND s.advertiser_id = t.advertiser_id
LEFT JOIN campaigns m ON m.id = t.campaign_id AND m.advertiser_id = t.advertiser_id
LEFT JOIN publishers p ON p.id = t.publisher_id AND p.status = 'active'
