-- uses: decided_book_edits
WITH last AS (
    FROM decided_book_edits WHERE reason = 'OK' QUALIFY seq = max(seq) OVER (PARTITION BY book_id)
)
SELECT books.* REPLACE (
           coalesce(last.title, books.title) AS title,
           coalesce(last.total_copies, books.total_copies) AS total_copies,
           coalesce(last.shelf_location, books.shelf_location) AS shelf_location),
       seq AS last_seq
FROM books LEFT JOIN last USING (book_id)
