WITH RECURSIVE edges AS (
    SELECT advertiser_id, attributed_publisher_id AS winner, publisher_id AS helper, count(*) AS weight
    FROM log_attributions
    WHERE conversion_type = 'install' AND advertiser_id IS NOT NULL
      AND publisher_id > 0 AND attributed_publisher_id > 0 AND publisher_id <> attributed_publisher_id
    GROUP BY ALL
), nodes AS (
    SELECT advertiser_id, publisher_id, sum(given)::BIGINT AS given, sum(received)::BIGINT AS received,
           count(*) OVER (PARTITION BY advertiser_id) AS n
    FROM (SELECT advertiser_id, helper AS publisher_id, weight AS given, 0 AS received FROM edges
          UNION ALL SELECT advertiser_id, winner, 0, weight FROM edges)
    GROUP BY advertiser_id, publisher_id
), passes AS (
    SELECT advertiser_id, winner, helper, weight / sum(weight) OVER (PARTITION BY advertiser_id, winner) AS part
    FROM edges
    UNION ALL
    SELECT advertiser_id, dead_end.publisher_id, anyone.publisher_id, 1 / anyone.n
    FROM nodes dead_end JOIN nodes anyone USING (advertiser_id)
    WHERE dead_end.received = 0
), scores (step, advertiser_id, publisher_id, n, score) AS (
    SELECT 0, advertiser_id, publisher_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT s.step + 1, s.advertiser_id, s.publisher_id, s.n,
           0.15::DOUBLE / s.n + 0.85 * coalesce(sum(p.part * giver.score), 0)
    FROM scores s
    LEFT JOIN passes p ON p.advertiser_id = s.advertiser_id AND p.helper = s.publisher_id
    LEFT JOIN scores giver ON giver.advertiser_id = p.advertiser_id AND giver.publisher_id = p.winner
    WHERE s.step < 20
    GROUP BY s.step, s.advertiser_id, s.publisher_id, s.n
)
SELECT advertiser_id, publisher_id, given AS assists_given, received AS assists_received, score
FROM scores JOIN nodes USING (advertiser_id, publisher_id)
WHERE step = 20
