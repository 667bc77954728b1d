WITH credited AS (
    SELECT *, CASE WHEN reengagement_publisher_id > 0 THEN reengagement_publisher_id
                   ELSE install_publisher_id END AS publisher_id
    FROM log_conversions
)
SELECT c.advertiser_id, s.name AS site_name, c.event_type, e.name AS site_event_name,
       coalesce(p.name, 'Organic') AS publisher_name, c.log_created::DATE AS date,
       sum(c.opens)::BIGINT AS open_count, count(*) FILTER (c.log_type = 'event') AS event_count,
       sum(c.installs)::BIGINT AS install_count
FROM credited c
LEFT JOIN sites s ON s.id = c.site_id AND s.advertiser_id = c.advertiser_id
LEFT JOIN site_events e ON e.id = c.site_event_id AND e.advertiser_id = c.advertiser_id
LEFT JOIN publishers p ON p.id = c.publisher_id
WHERE c.log_status = 'approved' AND c.debug_mode = 0 AND c.test_profile_id = 0
  AND c.log_created::DATE BETWEEN DATE '2015-10-01' AND DATE '2015-11-30'
GROUP BY c.advertiser_id, c.site_id, s.name, c.event_type, c.site_event_id, e.name, c.publisher_id, p.name, date
