-- uses: examined_cells
SELECT origin, table_name, row_id, column_name, text::BIGINT AS missing_id
FROM examined_cells AS child
WHERE parent IS NOT NULL AND text IS NOT NULL AND NOT EXISTS (
    FROM examined_cells AS stored
    WHERE stored.role = 'id' AND stored.table_name = child.parent AND stored.row_id = TRY_CAST(child.text AS BIGINT))
