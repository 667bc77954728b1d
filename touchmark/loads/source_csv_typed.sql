SELECT * EXCLUDE (has_header) FROM (${load_files}) WHERE has_header
