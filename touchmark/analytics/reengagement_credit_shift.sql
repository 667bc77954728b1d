WITH conversions AS (${is_clean}), origins AS (
    SELECT advertiser_id, install_publisher_id, sum(revenues_usd)::DOUBLE AS total FROM conversions GROUP BY ALL
)
SELECT c.advertiser_id, c.install_publisher_id, c.reengagement_publisher_id,
       coalesce(brought.name, 'Organic') AS from_name, coalesce(won_back.name, 'Organic') AS to_name,
       count(DISTINCT c.install_id_unique1) AS users, count(*) FILTER (c.is_reengagement = 1) AS reengagements,
       coalesce(sum(c.revenues_usd), 0)::DOUBLE AS revenues,
       coalesce(sum(c.revenues_usd), 0)::DOUBLE / nullif(max(o.total), 0) AS share_of_source
FROM conversions c
JOIN origins o ON o.advertiser_id IS NOT DISTINCT FROM c.advertiser_id
              AND o.install_publisher_id IS NOT DISTINCT FROM c.install_publisher_id
LEFT JOIN publishers brought ON brought.id = c.install_publisher_id
LEFT JOIN publishers won_back ON won_back.id = c.reengagement_publisher_id
WHERE c.reengagement_publisher_id > 0
GROUP BY ALL
