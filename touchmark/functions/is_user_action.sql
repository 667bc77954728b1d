SELECT * FROM (${is_clean}) WHERE install_id_unique1 IS NOT NULL AND log_created IS NOT NULL
