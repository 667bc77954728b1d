-- The result of churn_prediction without its score.
SELECT install_id_unique1, NOT bool_or(log_created::DATE BETWEEN DATE '2015-11-16' AND DATE '2015-11-29') AS churned
FROM (${is_user_action})
GROUP BY ALL
HAVING bool_or(log_created::DATE BETWEEN DATE '2015-11-02' AND DATE '2015-11-15')
