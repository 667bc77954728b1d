SELECT batch::BIGINT AS batch, log_created::DATE AS log_date, count(*) AS row_count,
       count(DISTINCT install_id_unique1) AS users, coalesce(sum(revenues_usd), 0)::DOUBLE AS revenues
FROM log_conversions
JOIN (VALUES (1, TIMESTAMP '2015-11-01'), (2, TIMESTAMP '2015-12-01'), (3, TIMESTAMP 'infinity')) batches (batch, until)
  ON log_received < until
WHERE log_status = 'approved'
GROUP BY ALL
