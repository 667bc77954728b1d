WITH RECURSIVE states AS (
    SELECT DISTINCT log_id, advertiser_id, install_id_unique1, log_created,
           CASE WHEN revenues_usd > 0 THEN 'paid' ELSE log_type || coalesce(':' || event_type, '') END AS state
    FROM (${is_user_action})
    WHERE log_type IN ('install', 'open', 'event')
), paths AS (
    SELECT advertiser_id, state, lead(state, 1, 'lost') OVER timeline AS next_state
    FROM states
    WINDOW timeline AS (PARTITION BY advertiser_id, install_id_unique1 ORDER BY log_created, log_id)
    QUALIFY count(*) FILTER (state = 'paid') OVER timeline = 0
), moves AS (
    SELECT advertiser_id, state, next_state, count(*) AS times FROM paths GROUP BY ALL
), chances (move_no, advertiser_id, state, visits, pay_chance) AS (
    SELECT DISTINCT 0, advertiser_id, state, 0::BIGINT, 0::DOUBLE FROM moves
    UNION ALL
    SELECT here.move_no + 1, m.advertiser_id, m.state, sum(m.times)::BIGINT,
           sum(m.times * CASE m.next_state WHEN 'paid' THEN 1 ELSE coalesce(onward.pay_chance, 0) END) / sum(m.times)
    FROM chances here
    JOIN moves m ON m.advertiser_id IS NOT DISTINCT FROM here.advertiser_id AND m.state = here.state
    LEFT JOIN chances onward
           ON onward.advertiser_id IS NOT DISTINCT FROM m.advertiser_id AND onward.state = m.next_state
    WHERE here.move_no < 20
    GROUP BY here.move_no, m.advertiser_id, m.state
)
SELECT advertiser_id, state, visits, pay_chance FROM chances WHERE move_no = 20
