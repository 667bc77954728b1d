-- The result of rejected_install_scoring without its score.
SELECT DISTINCT log_id, log_status = 'pending' OR log_created >= TIMESTAMP '2015-11-16' AS held_out,
       nullif(log_status, 'pending') = 'rejected' AS rejected
FROM log_conversions
WHERE log_type = 'install' AND debug_mode = 0 AND test_profile_id = 0 AND log_created IS NOT NULL
  AND log_status IN ('approved', 'rejected', 'pending')
