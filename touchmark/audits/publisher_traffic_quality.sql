WITH installs AS (
    SELECT DISTINCT i.*, NOT EXISTS (
        SELECT 1 FROM (${is_clean}) a
        WHERE a.log_type IN ('open', 'event') AND a.install_id_unique1 = i.install_id_unique1
          AND a.log_created >= i.log_created
    ) AS is_silent
    FROM log_conversions i
    WHERE i.debug_mode = 0 AND i.test_profile_id = 0 AND i.log_type = 'install'
)
SELECT i.advertiser_id, i.install_publisher_id, p.name AS publisher_name, count(*) AS installs,
       count(*) FILTER (i.log_status = 'rejected') AS rejected, count(*) FILTER (i.is_silent) AS silent,
       coalesce(sum(i.costs) FILTER (i.log_status = 'rejected'), 0)::DOUBLE AS rejected_costs,
       rejected / count(*) AS rejected_share, silent / count(*) AS silent_share
FROM installs i
LEFT JOIN publishers p ON p.id = i.install_publisher_id
GROUP BY i.advertiser_id, i.install_publisher_id, p.name
