SELECT * FROM (${is_user_action})
WHERE log_type = 'install'
QUALIFY row_number() OVER (PARTITION BY install_id_unique1 ORDER BY log_created, log_id) = 1
