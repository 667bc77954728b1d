SELECT install_id_unique1, log_id, advertiser_id,
       if(reengagement_publisher_id > 0, reengagement_publisher_id, install_publisher_id) AS publisher_id,
       log_created, revenues_usd::DOUBLE AS revenues_usd
FROM (${is_user_action})
WHERE revenues_usd > 0
QUALIFY row_number() OVER (PARTITION BY install_id_unique1 ORDER BY log_created, log_id) = 1
