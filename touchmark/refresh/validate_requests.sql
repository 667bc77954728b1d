SELECT *,
       CASE WHEN module_name IS NULL OR module_name NOT IN ('Engagement', 'UA', 'LTV') THEN 'bad_module'
            WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
            WHEN first_day > last_day THEN 'bad_order'
            ELSE 'ok' END AS verdict
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d?-\d\d?') THEN try_cast(start_date AS DATE)
           END AS first_day,
           CASE WHEN end_date IS NULL THEN requested_at::DATE
                WHEN regexp_full_match(end_date, '\d{4}-\d\d?-\d\d?') THEN try_cast(end_date AS DATE)
           END AS last_day
    FROM refresh_requests
)
