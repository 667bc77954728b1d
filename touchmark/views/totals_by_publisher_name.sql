SELECT c.advertiser_id, coalesce(p.name, 'Organic') AS publisher_name,
       count(DISTINCT [c.install_publisher_id]) AS merged_ids, sum(c.installs)::BIGINT AS installs,
       sum(c.revenues_usd)::DOUBLE AS revenues
FROM log_conversions c
LEFT JOIN publishers p ON p.id = c.install_publisher_id
GROUP BY ALL
