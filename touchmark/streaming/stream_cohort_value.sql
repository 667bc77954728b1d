WITH ages AS (
    SELECT advertiser_id, site_id, install_created::DATE AS install_date, install_interval_day AS age,
           count(DISTINCT install_id_unique1) AS users, coalesce(sum(installs), 0)::BIGINT AS installs,
           coalesce(sum(revenues_usd), 0) AS earned
    FROM (${is_clean})
    WHERE install_created IS NOT NULL AND install_interval_day IS NOT NULL
    GROUP BY ALL
)
SELECT advertiser_id, site_id, install_date, age::BIGINT AS install_interval_day, users, installs,
       earned::DOUBLE AS revenues,
       (sum(earned) OVER (PARTITION BY advertiser_id, site_id, install_date ORDER BY age))::DOUBLE AS revenues_cum
FROM ages
