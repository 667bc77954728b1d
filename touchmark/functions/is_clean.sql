SELECT * FROM log_conversions WHERE log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
