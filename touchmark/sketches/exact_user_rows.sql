-- The counts among which approx_heavy_users finds the largest.
SELECT advertiser_id, install_id_unique1, count(*) AS user_rows,
       (sum(count(*)) OVER (PARTITION BY advertiser_id))::BIGINT AS advertiser_rows
FROM log_conversions
WHERE advertiser_id IS NOT NULL AND install_id_unique1 IS NOT NULL
GROUP BY advertiser_id, install_id_unique1
