WITH RECURSIVE actions AS (
    SELECT * FROM (${is_clean}) WHERE install_id_unique1 IS NOT NULL
), items AS (
    SELECT DISTINCT install_id_unique1, event_type
    FROM actions
    WHERE log_type = 'event' AND event_type NOT IN ('purchase', 'refund')
), subsets AS (
    SELECT install_id_unique1, [event_type] AS members FROM items
    UNION ALL
    SELECT s.install_id_unique1, list_append(s.members, i.event_type)
    FROM subsets s
    JOIN items i ON i.install_id_unique1 = s.install_id_unique1 AND i.event_type > s.members[-1]
)
SELECT array_to_string(members, '|') AS event_types, len(members) AS set_size, count(*) AS users,
       count(*) FILTER (install_id_unique1 IN (SELECT install_id_unique1 FROM actions WHERE revenues_usd > 0)) AS payers
FROM subsets
GROUP BY members
HAVING 50 * count(*) >= (SELECT count(DISTINCT install_id_unique1) FROM items)
