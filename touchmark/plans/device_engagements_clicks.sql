WITH facts AS (
    SELECT advertiser_id, log_created, debug_mode, test_profile_id, device_type, costs,
           publisher_id, '0' AS device_carrier, clicks, 0 AS installs, 0 AS events, 0 AS opens, 0 AS revenues_usd
    FROM log_attributables
    WHERE log_type = 'click'
    UNION ALL
    SELECT advertiser_id, log_created, debug_mode, test_profile_id, device_type, costs,
           CASE reengagement_publisher_id WHEN 0 THEN install_publisher_id ELSE reengagement_publisher_id END,
           device_carrier, 0, installs, events, opens, revenues_usd
    FROM log_conversions
    WHERE log_status = 'approved'
)
SELECT f.advertiser_id, f.log_created::DATE AS date, coalesce(p.name, 'Organic') AS partner,
       coalesce(f.device_type, 'Unknown') AS device_type, coalesce(f.device_carrier, 'Unknown') AS device_carrier,
       sum(f.costs)::DOUBLE AS costs, sum(f.clicks)::BIGINT AS click_count,
       sum(f.installs)::BIGINT AS install_count, sum(f.events)::BIGINT AS event_count,
       sum(f.opens)::BIGINT AS open_count, sum(f.revenues_usd)::DOUBLE AS revenues_usd
FROM facts f
LEFT JOIN publishers p ON p.id = f.publisher_id
WHERE f.debug_mode = 0 AND f.test_profile_id = 0
  AND f.log_created::DATE BETWEEN DATE '2015-10-01' AND DATE '2015-11-30'
GROUP BY ALL
