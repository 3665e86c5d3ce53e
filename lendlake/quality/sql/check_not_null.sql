-- uses: examined_cells
SELECT origin, table_name, row_id, column_name FROM examined_cells WHERE role <> 'optional' AND text IS NULL
