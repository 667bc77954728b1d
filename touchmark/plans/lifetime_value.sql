WITH credited AS (
    SELECT *, CASE WHEN reengagement_publisher_id > 0 THEN reengagement_publisher_id
                   ELSE install_publisher_id END AS publisher_id
    FROM log_conversions
)
SELECT c.advertiser_id, c.site_id, s.name AS site_name, c.package_name, c.publisher_id,
       coalesce(p.name, 'Organic') AS publisher_name, p.ad_network_id, c.install_created::DATE AS date,
       c.install_interval_day::BIGINT AS install_interval_day, sum(c.installs)::BIGINT AS installs,
       sum(c.events)::BIGINT AS events, sum(c.revenues_usd)::DOUBLE AS revenues, sum(c.costs)::DOUBLE AS costs
FROM credited c
LEFT JOIN sites s ON s.id = c.site_id AND s.advertiser_id = c.advertiser_id
LEFT JOIN publishers p ON p.id = c.publisher_id
WHERE c.log_status = 'approved' AND c.log_type IN ('install', 'open', 'event')
  AND c.install_created::DATE BETWEEN DATE '2015-10-01' AND DATE '2015-11-30'
  AND c.log_created >= TIMESTAMP '2015-10-01' AND c.log_created < TIMESTAMP '2015-12-31'
GROUP BY ALL
