SELECT log_id, install_created, install_created::DATE + 30 AS horizon FROM log_conversions
