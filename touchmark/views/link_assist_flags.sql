SELECT conversion_id, publisher_id, attributed_publisher_id,
       (attributed_publisher_id > 0 AND publisher_id <> attributed_publisher_id) IS TRUE AS is_assist
FROM log_attributions
