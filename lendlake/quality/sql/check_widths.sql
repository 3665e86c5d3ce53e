-- uses: examined_cells
SELECT origin, table_name, row_id, column_name,
       CASE WHEN width IS NOT NULL THEN length(rtrim(text, ' ')) END::INTEGER AS actual_length, width AS allowed_length
FROM examined_cells
WHERE actual_length > width OR column_name = 'fine_amount' AND abs(TRY_CAST(text AS DECIMAL(18, 2))) > 999999.99
