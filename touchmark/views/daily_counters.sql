SELECT advertiser_id, site_id, log_created::DATE AS date, sum(installs)::BIGINT AS installs,
       sum(opens)::BIGINT AS opens, sum(events)::BIGINT AS events, sum(costs)::DOUBLE AS costs,
       sum(revenues_usd)::DOUBLE AS revenues
FROM log_conversions
GROUP BY ALL
