WITH waits AS (
    SELECT i.advertiser_id, i.install_publisher_id, date_sub('second', i.log_created, min(p.log_created)) AS wait
    FROM (${first_installs}) i
    LEFT JOIN (${is_user_action}) p
           ON p.install_id_unique1 = i.install_id_unique1 AND p.revenues_usd > 0 AND p.log_created >= i.log_created
    GROUP BY i.install_id_unique1, i.advertiser_id, i.install_publisher_id, i.log_created
)
SELECT advertiser_id, install_publisher_id, count(*) AS users, count(wait) AS payers,
       list(wait ORDER BY wait NULLS LAST)[(50 * count(wait) + 99) // 100] AS p50_seconds,
       list(wait ORDER BY wait NULLS LAST)[(90 * count(wait) + 99) // 100] AS p90_seconds
FROM waits
GROUP BY advertiser_id, install_publisher_id
