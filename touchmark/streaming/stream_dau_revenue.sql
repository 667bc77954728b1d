SELECT c.log_created::DATE AS date, c.advertiser_id, c.site_id, c.install_publisher_id, s.name AS site_name,
       count(DISTINCT c.install_id_unique1) AS users,
       count(DISTINCT c.install_id_unique1) FILTER (c.revenues_usd > 0) AS payers,
       sum(c.revenues_usd)::DOUBLE AS revenues
FROM (${is_clean}) c
LEFT JOIN sites s ON s.id = c.site_id AND s.advertiser_id = c.advertiser_id
WHERE c.log_type IN ('install', 'open', 'event') AND c.log_created IS NOT NULL
GROUP BY ALL
