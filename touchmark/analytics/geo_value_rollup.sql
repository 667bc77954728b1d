WITH totals AS (
    SELECT CASE grouping(country_code, region_code) WHEN 0 THEN 'region' WHEN 1 THEN 'country'
                ELSE 'advertiser' END AS level,
           advertiser_id, country_code, region_code, count(DISTINCT install_id_unique1) AS users,
           coalesce(sum(installs), 0)::BIGINT AS installs, coalesce(sum(revenues_usd), 0)::DOUBLE AS revenues,
           coalesce(sum(costs), 0)::DOUBLE AS costs
    FROM log_conversions
    WHERE log_status = 'approved' AND log_type IN ('install', 'open', 'event')
    GROUP BY advertiser_id, ROLLUP (country_code, region_code)
)
SELECT t.level, t.advertiser_id, t.country_code, t.region_code, n.name AS country_name, r.name AS region_name,
       t.users, t.installs, t.revenues, t.costs
FROM totals t
LEFT JOIN countries n ON n.code = t.country_code
LEFT JOIN regions r ON r.code = t.region_code
