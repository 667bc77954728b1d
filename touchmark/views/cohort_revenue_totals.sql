SELECT advertiser_id, site_id, install_publisher_id, install_date, install_interval_day::BIGINT AS install_interval_day,
       sum(revenues_usd)::DOUBLE AS revenues, (sum(sum(revenues_usd)) OVER cohort)::DOUBLE AS revenues_total
FROM (SELECT *, install_created::DATE AS install_date FROM log_conversions) c
GROUP BY advertiser_id, site_id, install_publisher_id, install_date, c.install_interval_day
WINDOW cohort AS (PARTITION BY advertiser_id, site_id, install_publisher_id, install_date)
