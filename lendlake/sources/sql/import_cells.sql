-- uses: declared_columns
WITH objects AS MATERIALIZED (
    SELECT * FROM import_rows
    WHERE CASE WHEN json_valid(payload) THEN
        json_type(payload) = 'OBJECT' AND json_type(payload, '$.*') <@ ['VARCHAR', 'NULL'] END
)
SELECT 'import' AS origin, row_no AS row_id, declared_columns.*,
       if(column_name IN json_keys(payload), payload ->> column_name, default_text) AS text,
       column_name NOT IN json_keys(payload) AND default_text IS NOT NULL AS is_default
FROM objects JOIN declared_columns ON table_name = target_table AND role <> 'id'
QUALIFY bool_and(text IS NULL OR CASE data_type
    WHEN 'bigint' THEN regexp_full_match(text, ' *[+-]?[0-9]+ *') AND TRY_CAST(text AS BIGINT) IS NOT NULL
    WHEN 'int' THEN regexp_full_match(text, ' *[+-]?[0-9]+ *') AND TRY_CAST(text AS INTEGER) IS NOT NULL
    WHEN 'date' THEN TRY_CAST(text AS DATE)::VARCHAR IS NOT DISTINCT FROM text AND length(text) = 10
    WHEN 'boolean' THEN text IN ('0', '1')
    WHEN 'decimal(8,2)' THEN regexp_full_match(text, '-?[0-9]{1,16}(\.[0-9]{1,2})?')
    ELSE true END) OVER (PARTITION BY row_no)
