-- uses: last_ids
SELECT row_no, target_table, last_id + row_number() OVER (PARTITION BY target_table ORDER BY row_no) AS new_id
FROM import_rows JOIN last_ids ON table_name = target_table
