-- What approx_publisher_overlap estimates.
WITH large AS (
    SELECT advertiser_id, publisher_id, list(DISTINCT conversion_id) AS ids
    FROM log_attributions
    WHERE advertiser_id IS NOT NULL AND conversion_id IS NOT NULL AND publisher_id > 0
    GROUP BY advertiser_id, publisher_id
    QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY advertiser_id)
)
SELECT advertiser_id, a.publisher_id AS publisher_a, b.publisher_id AS publisher_b,
       len(list_distinct(a.ids || b.ids)) AS in_either, len(list_intersect(a.ids, b.ids)) AS in_both
FROM large a JOIN large b USING (advertiser_id)
WHERE a.publisher_id < b.publisher_id
