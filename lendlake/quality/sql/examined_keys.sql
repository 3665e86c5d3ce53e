-- uses: examined_cells
SELECT origin, table_name, row_id,
       CASE WHEN role = 'id' THEN 'primary_key'
            WHEN column_name IN ('first_name', 'last_name') THEN 'author_name'
            WHEN column_name IN ('category_name', 'isbn', 'email') THEN column_name
            WHEN column_name = 'borrow_id' THEN 'fine_per_loan' END AS key_name,
       list(lower(rtrim(if(data_type = 'bigint', text::BIGINT::VARCHAR, text), ' ')) ORDER BY column_name) AS key_value
FROM examined_cells
WHERE key_name IS NOT NULL
GROUP BY origin, table_name, row_id, key_name
HAVING count(text) = count(*)
