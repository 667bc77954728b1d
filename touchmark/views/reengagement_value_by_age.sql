SELECT b.advertiser_id, b.log_id AS reengagement_id,
       coalesce(a.reengagement_interval_day, 0)::BIGINT AS cohort_interval_day,
       count(*) FILTER (a.is_reengagement = 1 AND a.reengagement_attributable_type = 'impression')
           AS view_through_reengagements,
       count(*) FILTER (a.is_reengagement = 1 AND a.reengagement_attributable_type = 'click')
           AS click_through_reengagements,
       coalesce(sum(a.is_reengagement), 0)::BIGINT AS reengagements,
       coalesce(sum(a.revenues_usd), 0)::DOUBLE AS revenues
FROM log_conversions b
LEFT JOIN log_conversions a ON a.reengagement_id = b.log_id AND a.advertiser_id = b.advertiser_id
WHERE b.is_reengagement = 1
GROUP BY ALL
