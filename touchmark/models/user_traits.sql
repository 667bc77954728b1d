-- The result of user_segments without the segment.
SELECT install_id_unique1, count(DISTINCT log_created::DATE) AS active_days,
       max(max(log_created::DATE)) OVER () - max(log_created::DATE) AS idle_days,
       greatest(sum(revenues_usd), 0)::DOUBLE AS revenues
FROM (${is_user_action})
GROUP BY install_id_unique1
