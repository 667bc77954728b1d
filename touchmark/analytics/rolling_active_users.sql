WITH visits AS (
    SELECT DISTINCT advertiser_id, site_id, install_id_unique1 AS user_id, log_created::DATE AS date
    FROM (${is_user_action})
    WHERE log_type IN ('install', 'open', 'event')
), calendar AS (
    SELECT advertiser_id, site_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM visits
    GROUP BY advertiser_id, site_id
)
SELECT c.advertiser_id, c.site_id, c.date,
       count(DISTINCT v.user_id) FILTER (v.date = c.date) AS users_1d,
       count(DISTINCT v.user_id) FILTER (v.date > c.date - 7) AS users_7d,
       count(DISTINCT v.user_id) AS users_30d, users_1d / nullif(users_30d, 0) AS stickiness
FROM calendar c
LEFT JOIN visits v ON v.advertiser_id IS NOT DISTINCT FROM c.advertiser_id
                  AND v.site_id IS NOT DISTINCT FROM c.site_id AND v.date BETWEEN c.date - 29 AND c.date
GROUP BY c.advertiser_id, c.site_id, c.date
