SELECT 'assisted_installs' AS report, count(*) AS row_count FROM (${assisted_installs})
UNION ALL SELECT 'clicks_installs_engagement', count(*) FROM (${clicks_installs_engagement})
UNION ALL SELECT 'clicks_reengagement', count(*) FROM (${clicks_reengagement})
UNION ALL SELECT 'cohort_revenue_events', count(*) FROM (${cohort_revenue_events})
UNION ALL SELECT 'dau_revenue', count(*) FROM (${dau_revenue})
UNION ALL SELECT 'device_engagements_clicks', count(*) FROM (${device_engagements_clicks})
UNION ALL SELECT 'engagements_by_event_name', count(*) FROM (${engagements_by_event_name})
UNION ALL SELECT 'lifetime_value', count(*) FROM (${lifetime_value})
UNION ALL SELECT 'lifetime_value_geo', count(*) FROM (${lifetime_value_geo})
UNION ALL SELECT 'ltv_installs_day', count(*) FROM (${ltv_installs_day})
UNION ALL SELECT 'mau_revenue', count(*) FROM (${mau_revenue})
UNION ALL SELECT 'mau_revenue_daily', count(*) FROM (${mau_revenue_daily})
UNION ALL SELECT 'reengagement_value_day', count(*) FROM (${reengagement_value_day})
UNION ALL SELECT 'retention_24h', count(*) FROM (${retention_24h})
UNION ALL SELECT 'wau_events_revenue', count(*) FROM (${wau_events_revenue})
