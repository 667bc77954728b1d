WITH delays AS (
    SELECT DISTINCT log_id, advertiser_id, site_id, greatest(date_sub('second', log_created, log_received), 0) AS delay
    FROM log_conversions
    WHERE log_created IS NOT NULL
)
SELECT advertiser_id, site_id, count(*) AS log_rows, count(*) FILTER (delay > 86400) AS over_one_day,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_seconds,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_seconds, max(delay) AS max_seconds
FROM delays
GROUP BY advertiser_id, site_id
