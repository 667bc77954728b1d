-- The sorted values whose quantiles approx_user_value_quantiles estimates.
WITH payers AS (
    SELECT advertiser_id, site_id, install_id_unique1, sum(revenues_usd)::DOUBLE AS value
    FROM (${is_clean})
    WHERE install_id_unique1 IS NOT NULL
    GROUP BY ALL
    HAVING value > 0
)
SELECT advertiser_id, site_id, list(value ORDER BY value) AS ascending FROM payers GROUP BY ALL
