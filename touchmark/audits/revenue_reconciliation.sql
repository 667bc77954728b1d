WITH amounts AS (
    SELECT advertiser_id, log_created::DATE AS date, coalesce(revenues_usd, 0) AS amount,
           row_number() OVER (PARTITION BY log_id) > 1 AS is_copy,
           CASE WHEN log_status IS DISTINCT FROM 'approved' THEN 'unapproved'
                WHEN debug_mode IS DISTINCT FROM 0 OR test_profile_id IS DISTINCT FROM 0 THEN 'debug_or_test'
                WHEN (log_type IN ('install', 'open', 'event')) IS NOT TRUE THEN 'other_type'
                ELSE 'reported' END AS fate
    FROM log_conversions
)
SELECT advertiser_id, date, sum(amount)::DOUBLE AS logged,
       sum(if(fate = 'unapproved', amount, 0))::DOUBLE AS unapproved,
       sum(if(fate = 'debug_or_test', amount, 0))::DOUBLE AS debug_or_test,
       sum(if(fate = 'other_type', amount, 0))::DOUBLE AS other_type,
       sum(if(fate = 'reported', amount, 0))::DOUBLE AS reported,
       sum(if(fate = 'reported' AND is_copy, amount, 0))::DOUBLE AS from_copies
FROM amounts
GROUP BY ALL
