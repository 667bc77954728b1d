SELECT row_number() OVER (
           ORDER BY site_id NULLS FIRST, advertiser_id NULLS FIRST, package_name NULLS FIRST,
                    reengagement_publisher_id NULLS FIRST, reengagement_ad_network_id NULLS FIRST,
                    reengagement_interval_day NULLS FIRST, log_id
       ) AS row_no,
       site_id, advertiser_id, package_name, reengagement_publisher_id, reengagement_ad_network_id,
       reengagement_interval_day::BIGINT AS reengagement_interval_day, log_id
FROM log_conversions
WHERE is_reengagement = 1 OR reengagement_id IS NOT NULL
