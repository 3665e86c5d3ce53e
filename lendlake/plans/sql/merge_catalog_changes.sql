-- uses: screened_additions, edited_books, delete_books
WITH stored AS (
    SELECT edited_books.*, seq AS deleted_at
    FROM edited_books LEFT JOIN (FROM delete_books WHERE reason = 'OK') USING (book_id)
), added AS (
    FROM screened_additions AS sent
    WHERE fault IS NULL AND NOT EXISTS (
        FROM stored WHERE lower(rtrim(stored.isbn, ' ')) = isbn_key AND (deleted_at IS NULL OR deleted_at > sent.seq))
    QUALIFY seq = min(seq) OVER (PARTITION BY isbn_key)
)
SELECT * EXCLUDE (last_seq, deleted_at), if(last_seq IS NULL, 'unchanged', 'edited') AS change_type
FROM stored WHERE deleted_at IS NULL
UNION ALL
SELECT (SELECT coalesce(max(book_id), 0) FROM books) + row_number() OVER (ORDER BY seq), isbn, title, author_id,
       category_id, publish_year, total_copies, total_copies, shelf_location, 'added'
FROM added
