WITH activity AS (
    SELECT * FROM log_conversions
    WHERE log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0 AND log_type IN ('open', 'event')
      AND log_created::DATE BETWEEN DATE '2015-10-01' AND DATE '2015-11-30'
), ages AS (
    SELECT b.advertiser_id, b.site_id, b.package_name, b.reengagement_publisher_id, b.reengagement_ad_network_id,
           b.log_created::DATE AS date, coalesce(a.reengagement_interval_day, 0) AS age,
           count(*) FILTER (a.is_reengagement = 1 AND a.reengagement_attributable_type = 'impression') AS by_view,
           count(*) FILTER (a.is_reengagement = 1 AND a.reengagement_attributable_type = 'click') AS by_click,
           coalesce(sum(a.is_reengagement), 0) AS starts, coalesce(sum(a.revenues_usd), 0) AS revenues
    FROM activity b
    LEFT JOIN activity a ON a.reengagement_id = b.log_id AND a.advertiser_id = b.advertiser_id
    WHERE b.is_reengagement = 1
    GROUP BY ALL
)
SELECT a.advertiser_id, a.site_id, s.name AS site_name, a.package_name, a.reengagement_publisher_id,
       p.name AS reengagement_publisher_name, a.reengagement_ad_network_id, a.date,
       a.age::BIGINT AS cohort_interval_day, (sum(a.starts) OVER cohort)::BIGINT AS reengagements,
       (sum(a.revenues) OVER cohort)::DOUBLE AS revenues_total, a.by_view AS view_through_reengagements,
       a.by_click AS click_through_reengagements, a.revenues::DOUBLE AS revenues,
       (sum(a.revenues) OVER so_far)::DOUBLE AS revenues_cum
FROM ages a
LEFT JOIN sites s ON s.id = a.site_id AND s.advertiser_id = a.advertiser_id
LEFT JOIN publishers p ON p.id = a.reengagement_publisher_id
WINDOW cohort AS (PARTITION BY a.advertiser_id, a.site_id, a.reengagement_publisher_id, a.date),
       so_far AS (cohort ORDER BY a.age, a.package_name NULLS FIRST, a.reengagement_ad_network_id NULLS FIRST)
