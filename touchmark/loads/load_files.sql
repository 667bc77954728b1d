WITH fields AS (${csv_fields}), widths AS (
    SELECT file_name, has_header, record_no, len(regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)')) AS width
    FROM export_records
), refused AS (
    SELECT file_name, has_header FROM fields WHERE is_bad AND field_no <= 9
    UNION
    SELECT file_name, has_header FROM widths
    GROUP BY ALL HAVING max(width) > greatest(9, max(width) FILTER (has_header AND record_no = 1))
), records AS (
    SELECT file_name, has_header, list(raw_value ORDER BY field_no) AS f
    FROM fields
    ANTI JOIN refused USING (file_name, has_header)
    GROUP BY file_name, has_header, record_no
)
SELECT file_name, has_header, nullif(f[1], '')::BIGINT AS entry_id, nullif(f[2], '')::TIMESTAMP AS created,
       nullif(f[3], '')::DATE AS install_date, f[4] AS publisher_name, f[5] AS postal_code,
       nullif(f[6], '')::BIGINT AS events, nullif(f[7], '')::DOUBLE AS revenues,
       lower(nullif(f[8], '')) IN ('1', 'true') AS is_reengagement, f[9] AS note
FROM records
