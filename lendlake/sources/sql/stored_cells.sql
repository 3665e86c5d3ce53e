-- uses: declared_columns
WITH stored(table_name, row_id, cells) AS (
    SELECT 'authors', author_id, to_json(authors) FROM authors
    UNION ALL SELECT 'categories', category_id, to_json(categories) FROM categories
    UNION ALL SELECT 'books', book_id, to_json(books) FROM books
    UNION ALL SELECT 'members', member_id, to_json(members) FROM members
    UNION ALL SELECT 'borrowings', borrow_id, to_json(borrowings) FROM borrowings
    UNION ALL SELECT 'fines', fine_id, to_json(fines) FROM fines
)
SELECT 'stored' AS origin, row_id, declared_columns.*, cells ->> column_name AS text, false AS is_default
FROM stored JOIN declared_columns USING (table_name)
