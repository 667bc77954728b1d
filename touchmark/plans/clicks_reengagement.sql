SELECT c.advertiser_id, c.reengagement_created::DATE AS date, coalesce(p.name, 'Organic') AS partner,
       coalesce(m.name, 'Organic') AS campaign, s.name AS apps,
       count(DISTINCT c.reengagement_attributable_id_unique1)
           FILTER (c.reengagement_attributable_type = 'click') AS clicks,
       count(*) FILTER (c.reengagement_attributable_type = 'click' AND c.reengagement_id = c.log_id) AS reengagements
FROM log_conversions c
LEFT JOIN publishers p ON p.id = c.reengagement_publisher_id AND p.status = 'active'
LEFT JOIN campaigns m ON m.id = c.campaign_id AND m.advertiser_id = c.advertiser_id
LEFT JOIN sites s ON s.id = c.site_id AND s.advertiser_id = c.advertiser_id
WHERE c.log_status = 'approved' AND c.log_type IN ('open', 'event') AND c.reengagement_publisher_id > 0
  AND c.reengagement_created::DATE BETWEEN DATE '2015-10-01' AND DATE '2015-11-30'
GROUP BY ALL
