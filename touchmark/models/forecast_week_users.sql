-- The result of dau_forecast without the forecast.
SELECT site_id, date, count(DISTINCT install_id_unique1) FILTER (log_created::DATE = date) AS actual_users
FROM (SELECT *, DATE '2015-11-23' + unnest(range(7))::INT AS date FROM (${is_user_action}))
WHERE site_id IS NOT NULL AND log_type IN ('install', 'open', 'event')
GROUP BY site_id, date
HAVING min(log_created) < TIMESTAMP '2015-11-23'
