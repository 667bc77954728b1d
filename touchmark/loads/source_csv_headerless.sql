SELECT * EXCLUDE (has_header) RENAME (postal_code AS f5) FROM (${load_files}) WHERE NOT has_header
