SELECT advertiser_id, site_id, log_created::DATE AS date, count(*) FILTER (is_reengagement = 1) AS flagged,
       count(*) FILTER (is_reengagement = 1 AND reengagement_attributable_type = 'click') AS flagged_by_click,
       count(*) FILTER (reengagement_id = log_id) AS self_linked
FROM log_conversions
GROUP BY ALL
