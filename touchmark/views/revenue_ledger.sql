SELECT log_id AS entry_id, install_id_unique1 AS user_id, log_created AS booked_at, revenues_usd::DOUBLE AS credit,
       costs::DOUBLE AS debit, 'USD' AS currency
FROM log_conversions
