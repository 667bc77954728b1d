SELECT advertiser_id, install_id_unique1, sum(revenues_usd)::DOUBLE AS revenues, max(log_created) AS last_seen,
       max(log_created) FILTER (revenues_usd > 0) AS last_payment,
       DATE '2015-12-01' - max(log_created)::DATE AS idle_days
FROM (${is_user_action})
WHERE advertiser_id IS NOT NULL AND log_created < TIMESTAMP '2015-12-01'
GROUP BY advertiser_id, install_id_unique1
HAVING sum(revenues_usd) > 0 AND max(log_created) < TIMESTAMP '2015-11-17'
   AND count(*) FILTER (is_reengagement = 1 AND log_created >= TIMESTAMP '2015-11-01') = 0
