WITH aged AS (
    SELECT *, date_trunc('month', install_created)::DATE AS install_month, unnest(range(31)) AS age_day
    FROM log_conversions
    WHERE log_status = 'approved' AND log_type IN ('install', 'open', 'event') AND install_created IS NOT NULL
      AND install_interval_day BETWEEN 0 AND 30
), curves AS (
    SELECT advertiser_id, install_publisher_id, install_month, age_day, coalesce(sum(installs), 0)::BIGINT AS installs,
           coalesce(sum(costs), 0) AS spent,
           coalesce(sum(revenues_usd) FILTER (install_interval_day <= age_day), 0) AS earned
    FROM aged
    GROUP BY ALL
)
SELECT advertiser_id, install_publisher_id, install_month, age_day, installs, spent::DOUBLE AS costs,
       earned::DOUBLE AS revenues_cum, earned::DOUBLE / nullif(installs, 0) AS value_per_install,
       min(age_day) FILTER (spent > 0 AND earned >= spent)
           OVER (PARTITION BY advertiser_id, install_publisher_id, install_month) AS payback_day
FROM curves
