SELECT l.advertiser_id, l.conversion_id, l.publisher_id, count(*) AS pairs
FROM log_attributions l
JOIN log_conversions c ON c.log_id = l.conversion_id AND c.advertiser_id = l.advertiser_id
GROUP BY ALL
