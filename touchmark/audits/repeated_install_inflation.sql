SELECT advertiser_id, install_id_unique1, count(*) FILTER (log_type = 'install') AS install_rows,
       count(DISTINCT log_id) FILTER (log_type = 'install') AS distinct_installs,
       coalesce(sum(revenues_usd), 0)::DOUBLE AS revenues,
       (coalesce(sum(revenues_usd), 0) * (install_rows - 1))::DOUBLE AS excess_revenues
FROM (${is_clean})
WHERE advertiser_id IS NOT NULL AND install_id_unique1 IS NOT NULL
GROUP BY advertiser_id, install_id_unique1
HAVING install_rows >= 2
