SELECT * REPLACE (
    coalesce(site_name, '') AS site_name, coalesce(campaign_name, '') AS campaign_name,
    coalesce(publisher_name, '') AS publisher_name
)
FROM (${named_touches})
