SELECT l.advertiser_id, l.publisher_id,
       CASE WHEN c.log_id IS NULL THEN 'orphan'
            WHEN l.advertiser_id IS DISTINCT FROM c.advertiser_id THEN 'other_tenant'
            WHEN l.conversion_type IS DISTINCT FROM c.log_type THEN 'other_type'
            WHEN l.conversion_created IS DISTINCT FROM c.log_created THEN 'other_time'
            WHEN c.log_status IS DISTINCT FROM 'approved' THEN 'not_approved'
            ELSE 'ok' END AS verdict,
       count(*) AS links, count(DISTINCT l.conversion_id) AS conversions
FROM log_attributions l
LEFT JOIN (SELECT DISTINCT * FROM log_conversions) c ON c.log_id = l.conversion_id
GROUP BY ALL
