WITH facts AS (
    SELECT advertiser_id, log_created, publisher_id, campaign_id, site_id,
           clicks, 0 AS installs, 0 AS opens, 0 AS events
    FROM log_attributables
    UNION ALL
    SELECT advertiser_id, log_created, install_publisher_id, campaign_id, site_id, 0, installs, opens, events
    FROM log_conversions
    WHERE log_status = 'approved'
)
SELECT f.advertiser_id, f.log_created::DATE AS log_date, p.name AS publisher, m.name AS campaign,
       s.name AS site_name, sum(f.clicks)::BIGINT AS clicks, sum(f.installs)::BIGINT AS installs,
       sum(f.opens)::BIGINT AS opens, sum(f.events)::BIGINT AS events
FROM facts f
LEFT JOIN publishers p ON p.id = f.publisher_id AND p.status = 'active'
LEFT JOIN campaigns m ON m.id = f.campaign_id AND m.advertiser_id = f.advertiser_id
LEFT JOIN sites s ON s.id = f.site_id AND s.advertiser_id = f.advertiser_id
WHERE f.log_created::DATE BETWEEN DATE '2015-10-01' AND DATE '2015-11-30'
GROUP BY ALL
