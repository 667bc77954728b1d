SELECT advertiser_id, log_type, log_status, count(*) AS log_rows FROM log_conversions GROUP BY ALL
