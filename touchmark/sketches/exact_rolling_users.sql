-- What approx_rolling_users estimates.
SELECT advertiser_id, install_publisher_id, log_created::DATE + age::INT AS date,
       count(DISTINCT install_id_unique1) AS users,
       count(DISTINCT install_id_unique1) FILTER (revenues_usd > 0) AS payers,
       coalesce(sum(revenues_usd), 0)::DOUBLE AS revenues
FROM (SELECT *, unnest(range(30)) AS age FROM (${is_user_action}))
WHERE log_type IN ('install', 'open', 'event')
GROUP BY ALL
HAVING min(age) = 0
