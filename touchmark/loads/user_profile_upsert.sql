SELECT install_id_unique1, min(log_created) AS first_seen, max(log_created) AS last_seen, count(*) AS actions,
       coalesce(sum(revenues_usd), 0)::DOUBLE AS revenues,
       last(device_type ORDER BY log_created, log_id) AS device_type,
       last(country_code ORDER BY log_created, log_id) AS country_code,
       CASE WHEN max(log_received) < TIMESTAMP '2015-11-01' THEN 1
            WHEN max(log_received) < TIMESTAMP '2015-12-01' THEN 2 ELSE 3 END::BIGINT AS last_batch
FROM (SELECT DISTINCT * FROM (${is_user_action}))
GROUP BY install_id_unique1
