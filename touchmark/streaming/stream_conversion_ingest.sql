SELECT DISTINCT log_id, advertiser_id, log_created, log_received,
       CASE WHEN log_created IS NULL THEN 'no_time'
            WHEN log_received > log_created + INTERVAL 72 HOUR THEN 'late' ELSE 'main' END AS route
FROM log_conversions
