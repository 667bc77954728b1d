WITH received AS (
    SELECT 'dau_revenue' AS report, date, daily_distinct_users AS measure FROM (${dau_revenue})
    WHERE date >= DATE '2015-11-01'
    UNION ALL
    SELECT 'clicks_installs_engagement', log_date, clicks FROM (${clicks_installs_engagement})
    WHERE log_date >= DATE '2015-11-01'
    UNION ALL
    SELECT 'retention_24h', date, retained_users FROM (${retention_24h})
)
SELECT report, date, report AS place, count(*) AS records, coalesce(sum(measure), 0)::BIGINT AS total
FROM received
GROUP BY ALL
