WITH cohort_rows AS (
    SELECT *, [advertiser_id, site_id, install_publisher_id] AS cohort
    FROM (${is_clean})
    WHERE install_id_unique1 IS NOT NULL AND install_created::DATE BETWEEN DATE '2015-10-01' AND DATE '2015-11-30'
), sizes AS (
    SELECT cohort, count(DISTINCT install_id_unique1) AS cohort_users FROM cohort_rows GROUP BY ALL
), ages AS (
    SELECT cohort, install_interval_day AS age, count(DISTINCT install_id_unique1) AS users
    FROM cohort_rows
    WHERE log_type = 'open' AND install_interval_day BETWEEN 1 AND 30
    GROUP BY ALL
), fits AS (
    SELECT cohort, cohort_users, count(*) AS points, regr_intercept(ln(users / cohort_users), ln(age)) AS a,
           regr_slope(ln(users / cohort_users), ln(age)) AS b
    FROM ages JOIN sizes USING (cohort)
    GROUP BY ALL
)
SELECT cohort[1] AS advertiser_id, cohort[2] AS site_id, cohort[3] AS install_publisher_id, cohort_users, points,
       exp(a) AS day1_rate, pow(2, b) AS doubling_factor, exp(a + b * ln(90)) AS day90_rate
FROM fits
WHERE points >= 5
