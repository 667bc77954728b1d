SELECT c.advertiser_id, n.name AS country, c.postal_code, z.latitude, z.longitude,
       sum(c.installs)::BIGINT AS installs, sum(c.events)::BIGINT AS events,
       sum(c.revenues_usd)::DOUBLE AS revenues, sum(c.costs)::DOUBLE AS costs, sum(c.opens)::BIGINT AS opens
FROM log_conversions c
LEFT JOIN postal_codes z USING (country_code, region_code, postal_code)
LEFT JOIN countries n ON n.code = c.country_code
WHERE c.log_status = 'approved' AND c.log_type IN ('install', 'open', 'event')
  AND c.install_created::DATE BETWEEN DATE '2015-10-01' AND DATE '2015-11-30'
GROUP BY c.advertiser_id, c.country_code, n.name, c.region_code, c.postal_code, z.latitude, z.longitude
