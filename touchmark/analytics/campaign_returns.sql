WITH facts AS (
    SELECT advertiser_id, campaign_id, log_type = 'impression' AS is_impression, clicks, costs
    FROM log_attributables
    WHERE debug_mode = 0 AND test_profile_id = 0
    UNION ALL BY NAME
    SELECT advertiser_id, campaign_id, installs, costs, revenues_usd FROM (${is_clean})
), totals AS (
    SELECT advertiser_id, campaign_id, count(*) FILTER (is_impression) AS impressions,
           coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(installs), 0)::BIGINT AS installs,
           coalesce(sum(costs), 0)::DOUBLE AS costs, coalesce(sum(revenues_usd), 0)::DOUBLE AS revenues
    FROM facts
    GROUP BY ALL
)
SELECT t.advertiser_id, t.campaign_id, m.name AS campaign_name, impressions, clicks, installs, costs, revenues,
       installs / nullif(clicks, 0) AS installs_per_click, costs / nullif(installs, 0) AS cost_per_install,
       revenues / nullif(costs, 0) AS return_on_spend
FROM totals t
LEFT JOIN campaigns m ON m.id = t.campaign_id AND m.advertiser_id = t.advertiser_id
