-- uses: declared_columns, stored_cells
SELECT table_name, column_name, data_type, count(origin) AS row_count, count(origin) - count(text) AS null_count,
       (max(length(text)) FILTER (data_type = 'string'))::INTEGER AS max_length
FROM declared_columns LEFT JOIN stored_cells USING (table_name, column_name, data_type)
GROUP BY ALL
