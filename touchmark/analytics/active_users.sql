SELECT grain,
       CASE grain WHEN 'day' THEN log_created::DATE
                  WHEN 'week' THEN date_trunc('week', log_created)::DATE - 1
                  ELSE date_trunc('month', log_created)::DATE END AS period,
       advertiser_id, site_id, count(DISTINCT install_id_unique1) AS users,
       count(DISTINCT install_id_unique1) FILTER (revenues_usd > 0) AS payers, sum(revenues_usd)::DOUBLE AS revenues
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM (${is_clean}))
WHERE log_type IN ('install', 'open', 'event') AND log_created IS NOT NULL
GROUP BY ALL
