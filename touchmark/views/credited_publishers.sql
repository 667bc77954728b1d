SELECT log_id, install_publisher_id, reengagement_publisher_id,
       if(reengagement_publisher_id > 0, reengagement_publisher_id, install_publisher_id) AS publisher_id,
       CASE reengagement_publisher_id WHEN 0 THEN install_publisher_id
            ELSE reengagement_publisher_id END AS strict_publisher_id
FROM log_conversions
