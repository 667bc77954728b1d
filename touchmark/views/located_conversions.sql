SELECT c.log_id, n.name AS country_name, r.name AS region_name, c.postal_code, z.latitude, z.longitude
FROM log_conversions c
LEFT JOIN postal_codes z USING (country_code, region_code, postal_code)
LEFT JOIN countries n ON n.code = c.country_code
LEFT JOIN regions r ON r.code = c.region_code
