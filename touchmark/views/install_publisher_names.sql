SELECT c.log_id, c.install_publisher_id, p.name AS publisher_name
FROM log_conversions c
LEFT JOIN publishers p ON p.id = c.install_publisher_id
