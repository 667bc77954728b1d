SELECT log_created::DATE AS date, advertiser_id, site_id, count(DISTINCT install_id_unique1) AS users,
       count(DISTINCT install_id_unique1) FILTER (revenues_usd > 0) AS payers, sum(revenues_usd)::DOUBLE AS revenues,
       CASE WHEN last_received < TIMESTAMP '2015-11-01' THEN 1
            WHEN last_received < TIMESTAMP '2015-12-01' THEN 2 ELSE 3 END::BIGINT AS last_batch
FROM (
    SELECT *, max(log_received) OVER (PARTITION BY log_created::DATE) AS last_received
    FROM (${is_clean})
    WHERE log_type IN ('install', 'open', 'event') AND log_created IS NOT NULL
)
GROUP BY ALL
