-- uses: decided_book_edits, edited_books
SELECT seq, book_id, if(reason IN ('OK', 'NO_MATCH'), 'SUCCESS', 'ERROR') AS result, reason,
       edited_books.title, edited_books.shelf_location, edited_books.total_copies
FROM decided_book_edits LEFT JOIN edited_books USING (book_id)
