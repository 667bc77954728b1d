SELECT advertiser_id, site_id, log_created::DATE AS date, 'touches' AS log, sum(costs)::DOUBLE AS costs,
       sum(clicks)::BIGINT AS clicks, 0::BIGINT AS installs
FROM log_attributables
GROUP BY advertiser_id, site_id, date
UNION ALL
SELECT advertiser_id, site_id, log_created::DATE AS date, 'conversions', sum(costs)::DOUBLE, 0, sum(installs)::BIGINT
FROM log_conversions
GROUP BY advertiser_id, site_id, date
