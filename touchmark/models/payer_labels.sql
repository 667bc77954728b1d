-- The result of payer_prediction without its score.
SELECT i.install_id_unique1, i.log_created >= TIMESTAMP '2015-11-16' AS held_out, count(a.log_id) > 0 AS pays_later
FROM (${first_installs}) i
LEFT JOIN (${is_user_action}) a
       ON a.install_id_unique1 = i.install_id_unique1 AND a.revenues_usd > 0
      AND a.log_created >= i.log_created + INTERVAL 72 HOUR AND a.log_created < i.log_created + INTERVAL 720 HOUR
WHERE i.log_created < TIMESTAMP '2015-12-01'
GROUP BY ALL
