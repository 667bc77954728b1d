WITH actions AS (
    SELECT DISTINCT * FROM (${is_user_action}) WHERE log_type IN ('open', 'event')
)
SELECT s.advertiser_id, s.reengagement_publisher_id, count(DISTINCT s.log_id) AS reengagements,
       count(DISTINCT s.log_id) FILTER (a.log_created < s.log_created) AS already_active,
       count(*) FILTER (a.log_created < s.log_created) AS actions_before,
       count(*) FILTER (a.log_created >= s.log_created) AS actions_after,
       coalesce(sum(a.revenues_usd) FILTER (a.log_created < s.log_created), 0)::DOUBLE AS revenues_before,
       coalesce(sum(a.revenues_usd) FILTER (a.log_created >= s.log_created), 0)::DOUBLE AS revenues_after
FROM actions s
JOIN actions a ON a.install_id_unique1 = s.install_id_unique1
              AND a.log_created >= s.log_created - INTERVAL 168 HOUR
              AND a.log_created < s.log_created + INTERVAL 168 HOUR
WHERE s.is_reengagement = 1
GROUP BY ALL
