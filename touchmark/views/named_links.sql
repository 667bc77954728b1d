SELECT l.conversion_id, toucher.name AS publisher_name, winner.name AS attributed_publisher_name
FROM log_attributions l
LEFT JOIN publishers toucher ON toucher.id = l.publisher_id
LEFT JOIN publishers winner ON winner.id = l.attributed_publisher_id
