WITH served AS (
    SELECT * FROM (${validate_requests})
    WHERE verdict = 'ok' AND module_name = 'UA'
    QUALIFY row_number() OVER (PARTITION BY advertiser_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT r.request_id, r.advertiser_id, c.site_id, c.log_created::DATE AS date,
       count(DISTINCT c.install_id_unique1) AS users,
       count(DISTINCT c.install_id_unique1) FILTER (c.revenues_usd > 0) AS payers,
       coalesce(sum(c.revenues_usd), 0)::DOUBLE AS revenues
FROM served r
JOIN log_conversions c ON c.advertiser_id = r.advertiser_id AND c.log_created::DATE BETWEEN r.first_day AND r.last_day
WHERE c.log_status = 'approved' AND c.debug_mode = 0 AND c.test_profile_id = 0
  AND c.log_type IN ('install', 'open', 'event')
GROUP BY ALL
