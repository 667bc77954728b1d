WITH in_time AS (
    SELECT * FROM log_conversions WHERE log_received < TIMESTAMP '2015-12-01'
), builds AS (
    SELECT *, 1 AS sign FROM (${mau_revenue_daily})
    UNION ALL
    SELECT *, -1 FROM (WITH log_conversions AS (SELECT * FROM in_time) ${mau_revenue_daily})
)
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS change FROM builds GROUP BY ALL HAVING change <> 0
