WITH participants AS (
    SELECT advertiser_id, publisher_id, install_id_unique1, held_out, date_trunc('hour', log_created) AS entered
    FROM reengagement_exposures
    WHERE advertiser_id IS NOT NULL AND publisher_id IS NOT NULL AND install_id_unique1 IS NOT NULL
      AND log_created IS NOT NULL AND held_out IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY advertiser_id, publisher_id, install_id_unique1 ORDER BY log_created, exposure_id) = 1
), actions AS (
    SELECT DISTINCT log_id, install_id_unique1, log_created, revenues_usd FROM (${is_user_action})
), outcomes AS (
    SELECT advertiser_id, publisher_id, install_id_unique1, held_out,
           count(*) FILTER (log_created >= entered - INTERVAL 28 DAYS AND log_created < entered) > 0 AS was_active,
           count(*) FILTER (log_created >= entered - INTERVAL 28 DAYS AND log_created < entered
                            AND revenues_usd > 0) > 0 AS had_paid,
           coalesce(sum(revenues_usd) FILTER (log_created >= entered AND log_created < entered + INTERVAL 14 DAYS),
                    0)::DOUBLE AS outcome
    FROM participants LEFT JOIN actions USING (install_id_unique1)
    GROUP BY ALL
), strata AS (
    SELECT advertiser_id, publisher_id, was_active, had_paid,
           count(*) FILTER (NOT held_out) AS shown, count(*) FILTER (held_out) AS withheld,
           avg(outcome) FILTER (NOT held_out) - avg(outcome) FILTER (held_out) AS lift,
           coalesce(var_samp(outcome) FILTER (NOT held_out), 0) AS shown_variance,
           coalesce(var_samp(outcome) FILTER (held_out), 0) AS withheld_variance
    FROM outcomes
    GROUP BY ALL
)
SELECT advertiser_id, publisher_id, sum(shown)::BIGINT AS shown_users, sum(withheld)::BIGINT AS held_out_users,
       coalesce(sum(shown) FILTER (lift IS NOT NULL), 0)::BIGINT AS compared_users,
       sum(shown * lift) / compared_users AS lift_per_user,
       sqrt(sum(shown * shown * (shown_variance / shown + withheld_variance / withheld)) FILTER (lift IS NOT NULL))
           / compared_users AS standard_error
FROM strata
GROUP BY advertiser_id, publisher_id
