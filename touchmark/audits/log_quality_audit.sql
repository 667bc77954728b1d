SELECT advertiser_id, count(DISTINCT log_id) AS log_rows, count(*) - count(DISTINCT log_id) AS copies,
       count(DISTINCT log_id) FILTER (install_id_unique1 IS NULL) AS no_user,
       count(DISTINCT log_id) FILTER (log_created IS NULL OR install_created IS NULL) AS no_time,
       count(DISTINCT log_id) FILTER (log_created < install_created) AS before_install,
       count(DISTINCT log_id) FILTER (install_interval_day <> log_created::DATE - install_created::DATE) AS wrong_age,
       count(DISTINCT log_id) FILTER ((log_type IN ('install', 'open', 'event', 'update')) IS NOT TRUE) AS odd_type,
       count(DISTINCT log_id) FILTER (reengagement_id IS NOT NULL AND start_id IS NULL) AS lost_start
FROM log_conversions
LEFT JOIN (SELECT DISTINCT log_id AS start_id FROM log_conversions WHERE is_reengagement = 1)
       ON start_id = reengagement_id
GROUP BY advertiser_id
