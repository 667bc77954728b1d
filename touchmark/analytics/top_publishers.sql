WITH months AS (
    SELECT advertiser_id, site_id, date_trunc('month', log_created)::DATE AS month,
           CASE WHEN reengagement_publisher_id > 0 THEN reengagement_publisher_id
                ELSE install_publisher_id END AS publisher_id,
           coalesce(sum(revenues_usd), 0) AS revenues, count(DISTINCT install_id_unique1) AS users
    FROM (${is_clean})
    WHERE advertiser_id IS NOT NULL AND site_id IS NOT NULL AND log_created IS NOT NULL AND publisher_id > 0
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY advertiser_id, site_id, month ORDER BY revenues DESC, publisher_id) AS place
    FROM months
)
SELECT r.advertiser_id, r.site_id, r.month, r.place AS revenue_rank, r.publisher_id, p.name AS publisher_name,
       r.revenues::DOUBLE AS revenues, r.users, earlier.place AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier ON earlier.advertiser_id = r.advertiser_id AND earlier.site_id = r.site_id
                        AND earlier.publisher_id = r.publisher_id AND earlier.month = r.month - INTERVAL 1 MONTH
LEFT JOIN publishers p ON p.id = r.publisher_id
WHERE r.place <= 5
