WITH actions AS (${is_user_action}), cohorts AS (
    SELECT advertiser_id, site_id, install_id_unique1, log_created::DATE AS install_date,
           unnest([1, 3, 7, 14, 30]) AS age
    FROM (${first_installs})
)
SELECT c.advertiser_id, c.site_id, c.install_date, c.age::BIGINT AS age_day,
       count(DISTINCT c.install_id_unique1) AS cohort_users,
       count(DISTINCT c.install_id_unique1) FILTER (o.log_created::DATE = c.install_date + c.age) AS retained_users,
       count(DISTINCT c.install_id_unique1) FILTER (o.log_created::DATE >= c.install_date + c.age) AS returning_users,
       retained_users / cohort_users AS retention_rate
FROM cohorts c
LEFT JOIN actions o ON o.install_id_unique1 = c.install_id_unique1 AND o.log_type = 'open'
WHERE c.install_date + c.age <= (SELECT max(log_created)::DATE FROM actions)
GROUP BY c.advertiser_id, c.site_id, c.install_date, c.age
