WITH days AS (
    SELECT advertiser_id, publisher_id, log_created::DATE AS date, coalesce(sum(clicks), 0)::BIGINT AS clicks
    FROM log_attributables
    WHERE log_type = 'click' AND debug_mode = 0 AND test_profile_id = 0
      AND advertiser_id IS NOT NULL AND publisher_id IS NOT NULL AND log_created IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT d.*, (
        SELECT coalesce(sum(e.clicks), 0) FROM days e
        WHERE e.advertiser_id = d.advertiser_id AND e.publisher_id = d.publisher_id
          AND e.date BETWEEN d.date - 14 AND d.date - 1
    ) AS recent
    FROM days d
)
SELECT d.advertiser_id, d.publisher_id, d.date, d.clicks, d.recent / 14 AS baseline, (
    SELECT coalesce(sum(c.installs), 0)::BIGINT FROM (${is_clean}) c
    WHERE c.advertiser_id = d.advertiser_id AND c.install_publisher_id = d.publisher_id AND c.log_created::DATE = d.date
) AS installs
FROM compared d
WHERE d.clicks >= 20 AND 14 * d.clicks > 3 * d.recent AND d.date >= (SELECT min(date) + 14 FROM days)
