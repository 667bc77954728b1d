-- What approx_active_users estimates.
SELECT advertiser_id, site_id, grain,
       CASE grain WHEN 'day' THEN log_created::DATE
                  WHEN 'week' THEN date_trunc('week', log_created)::DATE - 1
                  WHEN 'month' THEN date_trunc('month', log_created)::DATE END AS period,
       count(*) AS log_rows, count(DISTINCT install_id_unique1) AS users
FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM (${is_user_action}))
WHERE log_type IN ('install', 'open', 'event')
GROUP BY ALL
