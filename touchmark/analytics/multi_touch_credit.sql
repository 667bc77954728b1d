WITH touchers AS (
    SELECT DISTINCT c.log_id, c.advertiser_id, c.install_publisher_id, l.publisher_id
    FROM (${is_clean}) c
    JOIN log_attributions l ON l.conversion_id = c.log_id
    WHERE c.log_type = 'install' AND l.conversion_type = 'install' AND l.publisher_id > 0
)
SELECT advertiser_id, publisher_id, count(*) AS touched_installs, count(*) FILTER (crowd = 1) AS sole_installs,
       count(*) FILTER (publisher_id = install_publisher_id) AS won_installs, sum(1 / crowd) AS linear_installs
FROM (SELECT *, count(*) OVER (PARTITION BY log_id) AS crowd FROM touchers)
GROUP BY ALL
