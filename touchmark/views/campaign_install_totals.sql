SELECT m.advertiser_id, m.id AS campaign_id, sum(coalesce(c.installs, 0))::BIGINT AS installs,
       sum(coalesce(c.revenues_usd, 0))::DOUBLE AS revenues
FROM campaigns m
LEFT JOIN log_conversions c ON c.campaign_id = m.id AND c.advertiser_id = m.advertiser_id
GROUP BY ALL
