-- Every field of every data record, unquoted, with the type of its position and whether it is bad.
WITH split AS (
    SELECT file_name, record_no, has_header,
           regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
    FROM export_records
    WHERE NOT (has_header AND record_no = 1)
), numbered AS (
    SELECT file_name, record_no, has_header, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS field
    FROM split
), unquoted AS (
    SELECT file_name, record_no, has_header, field_no,
           ['integer', 'datetime', 'date', 'text', 'text', 'integer', 'double', 'bit', 'text', 'none'][field_no]
               AS expected,
           CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END AS raw_value
    FROM numbered
)
SELECT *, expected = 'none' OR raw_value <> '' AND NOT CASE expected
    WHEN 'integer' THEN regexp_full_match(raw_value, ' *[+-]?\d+ *') AND try_cast(raw_value AS BIGINT) IS NOT NULL
    WHEN 'double' THEN regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    WHEN 'date' THEN regexp_full_match(raw_value, '\d{4}-\d\d?-\d\d?') AND try_cast(raw_value AS DATE) IS NOT NULL
    WHEN 'datetime' THEN try_cast(raw_value AS TIMESTAMP) IS NOT NULL
        AND regexp_full_match(raw_value, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(\.\d{1,6})?')
    ELSE true END AS is_bad
FROM unquoted
WHERE field_no <= 10
