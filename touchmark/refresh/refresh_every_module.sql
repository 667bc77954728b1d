SELECT module_name, report, action, DATE '2015-10-01' AS start_date, DATE '2015-11-30' AS end_date, row_count
FROM (
    SELECT 'Engagement', 'retention_24h', 'built', count(*) FROM (${retention_24h})
    UNION ALL SELECT 'UA', 'dau_revenue', 'built', count(*) FROM (${dau_revenue})
    UNION ALL SELECT 'UA', 'clicks_installs_engagement', 'built', count(*) FROM (${clicks_installs_engagement})
    UNION ALL SELECT 'LTV', 'retention_24h', 'reused', count(*) FROM (${retention_24h})
    UNION ALL SELECT 'LTV', 'lifetime_value_geo', 'built', count(*) FROM (${lifetime_value_geo})
    UNION ALL SELECT 'LTV', 'ltv_installs_day', 'built', count(*) FROM (${ltv_installs_day})
) runs (module_name, report, action, row_count)
