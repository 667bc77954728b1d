WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, log_created) - to_minutes(unnest([0, 5])) AS window_start
    FROM log_attributables
    WHERE log_type = 'click' AND debug_mode = 0 AND test_profile_id = 0
      AND site_id IS NOT NULL AND publisher_id IS NOT NULL AND log_created IS NOT NULL
)
SELECT site_id, publisher_id, window_start, sum(clicks)::BIGINT AS clicks, coalesce(sum(costs), 0)::DOUBLE AS costs
FROM windowed
GROUP BY ALL
HAVING sum(windowed.clicks) >= 20
