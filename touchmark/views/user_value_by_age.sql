SELECT advertiser_id, install_id_unique1, a.install_interval_day::BIGINT AS cohort_interval_day,
       sum(a.installs)::BIGINT AS installs, sum(a.events)::BIGINT AS events, sum(a.revenues_usd)::DOUBLE AS revenues
FROM log_conversions i
JOIN log_conversions a USING (advertiser_id, install_id_unique1)
WHERE i.log_type = 'install'
GROUP BY ALL
