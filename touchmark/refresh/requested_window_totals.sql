WITH activity AS (
    SELECT * FROM log_conversions
    WHERE log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
      AND log_type IN ('install', 'open', 'event')
)
SELECT r.request_id, r.verdict,
       CASE r.verdict WHEN 'ok' THEN count(DISTINCT c.install_id_unique1) END AS users,
       CASE r.verdict WHEN 'ok' THEN count(DISTINCT c.install_id_unique1) FILTER (c.revenues_usd > 0) END AS payers,
       CASE r.verdict WHEN 'ok' THEN coalesce(sum(c.revenues_usd), 0)::DOUBLE END AS revenues
FROM (${validate_requests}) r
LEFT JOIN activity c ON c.advertiser_id = r.advertiser_id AND c.log_created::DATE BETWEEN r.first_day AND r.last_day
GROUP BY r.request_id, r.verdict
