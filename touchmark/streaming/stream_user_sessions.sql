WITH instants AS (
    SELECT install_id_unique1, log_created, count(*) AS actions, coalesce(sum(revenues_usd), 0) AS revenues,
           log_created > lag(log_created) OVER (PARTITION BY install_id_unique1 ORDER BY log_created)
                         + INTERVAL 30 MINUTE AS after_pause
    FROM (${is_user_action})
    WHERE log_type IN ('open', 'event')
    GROUP BY install_id_unique1, log_created
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY install_id_unique1 ORDER BY log_created) AS session_no
    FROM instants
)
SELECT install_id_unique1, min(log_created) AS session_start, max(log_created) AS session_end,
       sum(actions)::BIGINT AS actions, sum(revenues)::DOUBLE AS revenues
FROM numbered
GROUP BY install_id_unique1, session_no
