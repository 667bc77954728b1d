WITH weeks AS (
    SELECT DISTINCT advertiser_id, site_id, install_id_unique1, date_trunc('week', log_created)::DATE - 1 AS week
    FROM (${is_user_action})
    WHERE log_type IN ('install', 'open', 'event')
), histories AS (
    SELECT advertiser_id, site_id, list(week) AS active, unnest(list_distinct(list(week) || list(week + 7))) AS week
    FROM weeks
    GROUP BY advertiser_id, site_id, install_id_unique1
), statuses AS (
    SELECT *, CASE WHEN NOT list_contains(active, week) THEN 'churned'
                   WHEN week = list_min(active) THEN 'new'
                   WHEN list_contains(active, week - 7) THEN 'retained'
                   ELSE 'resurrected' END AS status
    FROM histories
    WHERE week <= (SELECT max(week) FROM weeks)
)
SELECT advertiser_id, site_id, week,
       count(*) FILTER (status = 'new') AS new_users, count(*) FILTER (status = 'retained') AS retained_users,
       count(*) FILTER (status = 'resurrected') AS resurrected_users,
       count(*) FILTER (status = 'churned') AS churned_users
FROM statuses
GROUP BY ALL
