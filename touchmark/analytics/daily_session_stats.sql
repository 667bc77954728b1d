WITH actions AS (
    SELECT DISTINCT * FROM (${is_user_action}) WHERE log_type IN ('open', 'event')
), breaks AS (
    SELECT *, log_created > lag(log_created) OVER timeline + INTERVAL 30 MINUTE AS after_pause
    FROM actions
    WINDOW timeline AS (PARTITION BY advertiser_id, site_id, install_id_unique1 ORDER BY log_created, log_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER so_far AS session_no
    FROM breaks
    WINDOW so_far AS (PARTITION BY advertiser_id, site_id, install_id_unique1 ORDER BY log_created, log_id)
), visits AS (
    SELECT advertiser_id, site_id, install_id_unique1, session_no, min(log_created)::DATE AS date,
           count(*) AS actions, date_sub('second', min(log_created), max(log_created)) AS length,
           coalesce(sum(revenues_usd), 0) AS revenues
    FROM numbered
    GROUP BY ALL
)
SELECT advertiser_id, site_id, date, count(*) AS sessions, count(DISTINCT install_id_unique1) AS users,
       count(*) FILTER (actions = 1) AS single_action_sessions, sum(length)::BIGINT AS total_seconds,
       max(length) AS max_seconds, sum(revenues)::DOUBLE AS revenues
FROM visits
GROUP BY ALL
