SELECT 'authors' AS table_name, count(*) AS row_count, coalesce(max(author_id), 0) AS last_id FROM authors
UNION ALL SELECT 'categories', count(*), coalesce(max(category_id), 0) FROM categories
UNION ALL SELECT 'books', count(*), coalesce(max(book_id), 0) FROM books
UNION ALL SELECT 'members', count(*), coalesce(max(member_id), 0) FROM members
UNION ALL SELECT 'borrowings', count(*), coalesce(max(borrow_id), 0) FROM borrowings
UNION ALL SELECT 'fines', count(*), coalesce(max(fine_id), 0) FROM fines
