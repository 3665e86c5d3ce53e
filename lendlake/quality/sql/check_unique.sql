-- uses: examined_keys
SELECT origin, table_name, row_id, key_name, count(*) OVER (PARTITION BY table_name, key_name, key_value) AS group_size
FROM examined_keys
QUALIFY group_size > 1
