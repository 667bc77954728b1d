SELECT * REPLACE (coalesce(site_name, '') AS site_name, coalesce(package_name, '') AS package_name)
FROM (${lifetime_value})
