SELECT log_id, install_created, log_created, if(hours < 25, 1, (hours + 23) // 24) AS period
FROM (SELECT *, date_sub('hour', install_created, log_created) AS hours FROM log_conversions)
