SELECT log_created::DATE AS log_date,
       CASE WHEN log_created IS NULL THEN 'no_time' WHEN advertiser_id IS NULL THEN 'no_advertiser'
            WHEN log_type IS NULL THEN 'no_type' ELSE 'loaded' END AS outcome,
       count(DISTINCT log_id) AS stored_rows, count(*) - count(DISTINCT log_id) AS dropped_copies
FROM log_conversions
GROUP BY ALL
