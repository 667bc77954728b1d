SELECT log_id, install_created, log_created, if(days < 1, 1, days) AS period
FROM (SELECT *, log_created::DATE - install_created::DATE AS days FROM log_conversions)
