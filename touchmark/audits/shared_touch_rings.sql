WITH RECURSIVE credits AS (
    SELECT DISTINCT install_id_unique1 AS user_id, reengagement_attributable_id_unique1 AS touch
    FROM log_conversions
    WHERE user_id IS NOT NULL AND touch IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM credits a JOIN credits b USING (touch)
), reachable AS (
    SELECT user_id, other FROM links
    UNION
    SELECT r.user_id, l.other FROM reachable r JOIN links l ON l.user_id = r.other
)
SELECT r.user_id AS install_id_unique1, min(r.other) AS ring_id, count(DISTINCT r.other) AS ring_users,
       count(DISTINCT c.touch) AS ring_touches
FROM reachable r
JOIN credits c ON c.user_id = r.other
GROUP BY r.user_id
HAVING ring_users > 1
