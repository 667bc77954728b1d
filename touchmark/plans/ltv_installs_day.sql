WITH activity AS (
    SELECT * FROM log_conversions
    WHERE log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
      AND log_created >= TIMESTAMP '2015-10-01' AND log_created < TIMESTAMP '2015-12-30'
), ages AS (
    SELECT i.advertiser_id, i.site_id, i.install_publisher_id, i.log_created::DATE AS date,
           a.install_interval_day AS age, sum(a.installs) AS installs, sum(a.events) AS events,
           sum(a.revenues_usd) AS revenues
    FROM activity i
    JOIN activity a USING (advertiser_id, install_id_unique1)
    WHERE i.log_type = 'install' AND i.log_created::DATE <= DATE '2015-11-30'
    GROUP BY ALL
)
SELECT a.advertiser_id, a.site_id, s.name AS site_name, a.install_publisher_id, p.name AS install_publisher_name,
       p.ad_network_id AS install_ad_network_id, a.date, a.age::BIGINT AS cohort_interval_day,
       a.installs::BIGINT AS installs1, (sum(a.installs) OVER cohort)::BIGINT AS installs,
       (sum(a.revenues) OVER cohort)::DOUBLE AS revenues_total, (sum(a.events) OVER cohort)::BIGINT AS events_total,
       (sum(a.revenues) OVER so_far)::DOUBLE AS revenues_cum, (sum(a.events) OVER so_far)::BIGINT AS events_cum,
       a.revenues::DOUBLE AS revenues, a.events::BIGINT AS events
FROM ages a
LEFT JOIN sites s ON s.id = a.site_id AND s.advertiser_id = a.advertiser_id
LEFT JOIN publishers p ON p.id = a.install_publisher_id
WINDOW cohort AS (PARTITION BY a.advertiser_id, a.site_id, a.install_publisher_id, a.date),
       so_far AS (cohort ORDER BY a.age NULLS FIRST)
