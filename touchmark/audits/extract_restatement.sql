SELECT advertiser_id, site_id, log_created::DATE AS date, count(*) FILTER (is_late) AS late_rows,
       count(DISTINCT install_id_unique1) FILTER (NOT is_late) AS users_first,
       count(DISTINCT install_id_unique1) AS users_final,
       coalesce(sum(revenues_usd) FILTER (NOT is_late), 0)::DOUBLE AS revenues_first,
       coalesce(sum(revenues_usd), 0)::DOUBLE AS revenues_final
FROM (SELECT *, log_received::DATE > log_created::DATE AS is_late FROM (${is_clean}))
WHERE log_type IN ('install', 'open', 'event') AND log_created IS NOT NULL
GROUP BY ALL
HAVING late_rows > 0
