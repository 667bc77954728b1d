SELECT file_name, record_no, field_no, expected, raw_value FROM (${csv_fields}) WHERE is_bad
