-- Payers, revenue and refunds per advertiser, day and country.
WITH totals AS (
    SELECT advertiser_id, date(log_created) AS date, country_code,
           count(DISTINCT IF(revenues_usd > 0, install_id_unique1, NULL)) AS payers,
           coalesce(sum(revenues_usd), 0) AS revenues,
           count_if(revenues_usd < 0) AS refunds
    FROM {log_conversions}
    WHERE log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
      AND log_created >= CAST(:start AS timestamp_ntz) AND log_created < CAST(date_add(:end, 1) AS timestamp_ntz)
      AND (:advertiser_id IS NULL OR advertiser_id = :advertiser_id)
    GROUP BY ALL
)
SELECT advertiser_id, date, country_code, countries.name AS country_name, payers, revenues, refunds
FROM totals LEFT JOIN {countries} countries ON country_code = countries.code
