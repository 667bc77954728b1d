WITH installs AS (${first_installs}), steps AS (
    SELECT e.install_id_unique1, e.event_type, e.log_created
    FROM (${is_user_action}) e
    JOIN installs i USING (install_id_unique1)
    WHERE e.log_type = 'event' AND e.log_created >= i.log_created AND e.log_created < i.log_created + INTERVAL 168 HOUR
), registrations AS (
    SELECT install_id_unique1, min(log_created) AS reached FROM steps WHERE event_type = 'registration' GROUP BY ALL
), tutorials AS (
    SELECT install_id_unique1, min(s.log_created) AS reached
    FROM steps s JOIN registrations r USING (install_id_unique1)
    WHERE s.event_type = 'tutorial_complete' AND s.log_created >= r.reached
    GROUP BY ALL
), purchases AS (
    SELECT install_id_unique1, min(s.log_created) AS reached
    FROM steps s JOIN tutorials t USING (install_id_unique1)
    WHERE s.event_type = 'purchase' AND s.log_created >= t.reached
    GROUP BY ALL
)
SELECT i.advertiser_id, i.site_id, i.install_publisher_id, count(*) AS installed, count(r.reached) AS registered,
       count(t.reached) AS tutored, count(p.reached) AS purchased
FROM installs i
LEFT JOIN registrations r USING (install_id_unique1)
LEFT JOIN tutorials t USING (install_id_unique1)
LEFT JOIN purchases p USING (install_id_unique1)
GROUP BY ALL
