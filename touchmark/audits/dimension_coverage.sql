WITH used (table_name, column_name, dimension, key_id, advertiser_id) AS (
    SELECT 'log_conversions',
           unnest(['site_id', 'campaign_id', 'site_event_id', 'install_publisher_id', 'reengagement_publisher_id']),
           unnest(['site', 'campaign', 'event', 'publisher', 'publisher']),
           unnest([site_id, campaign_id, site_event_id, install_publisher_id, reengagement_publisher_id]), advertiser_id
    FROM log_conversions
    UNION ALL
    SELECT 'log_attributables', unnest(['site_id', 'campaign_id', 'publisher_id']),
           unnest(['site', 'campaign', 'publisher']), unnest([site_id, campaign_id, publisher_id]), advertiser_id
    FROM log_attributables
    UNION ALL
    SELECT 'log_attributions', unnest(['site_id', 'publisher_id', 'attributed_publisher_id']),
           unnest(['site', 'publisher', 'publisher']), unnest([site_id, publisher_id, attributed_publisher_id]),
           advertiser_id
    FROM log_attributions
), known (dimension, id, owner_id) AS (
    SELECT 'site', id, advertiser_id FROM sites
    UNION ALL SELECT 'campaign', id, advertiser_id FROM campaigns
    UNION ALL SELECT 'event', id, advertiser_id FROM site_events
    UNION ALL SELECT 'publisher', id, NULL FROM publishers
)
SELECT u.table_name, u.column_name, u.key_id,
       CASE WHEN k.id IS NULL THEN 'missing' ELSE 'other_tenant' END AS problem, count(*) AS log_rows
FROM used u
LEFT JOIN known k ON k.dimension = u.dimension AND k.id = u.key_id
WHERE u.key_id <> 0 AND (k.id IS NULL OR k.owner_id <> u.advertiser_id)
GROUP BY ALL
