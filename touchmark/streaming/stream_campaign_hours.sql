WITH facts AS (
    SELECT log_created, advertiser_id, campaign_id, clicks, costs
    FROM log_attributables
    WHERE debug_mode = 0 AND test_profile_id = 0 AND log_type = 'click'
    UNION ALL BY NAME
    SELECT log_created, advertiser_id, campaign_id, installs, costs, revenues_usd FROM (${is_clean})
)
SELECT date_trunc('hour', log_created) AS hour_start, advertiser_id, campaign_id,
       coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(installs), 0)::BIGINT AS installs,
       coalesce(sum(costs), 0)::DOUBLE AS costs, coalesce(sum(revenues_usd), 0)::DOUBLE AS revenues
FROM facts
WHERE log_created IS NOT NULL
GROUP BY ALL
