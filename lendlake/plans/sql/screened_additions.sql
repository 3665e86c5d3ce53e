-- uses: typed_requests
SELECT *, lower(rtrim(isbn, ' ')) AS isbn_key, CASE
    WHEN error IS NOT NULL THEN 'BAD_REQUEST'
    WHEN length(rtrim(isbn, ' ')) > 20 OR length(rtrim(title, ' ')) > 200 OR length(rtrim(shelf_location, ' ')) > 20
        THEN 'TOO_LONG'
    WHEN total_copies < 0 THEN 'COPIES_CHECK'
    WHEN author_id NOT IN (SELECT author_id FROM authors) THEN 'UNKNOWN_AUTHOR'
    WHEN category_id NOT IN (SELECT category_id FROM categories) THEN 'UNKNOWN_CATEGORY' END AS fault
FROM typed_requests
WHERE kind = 'add_book'
