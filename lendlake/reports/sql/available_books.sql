-- uses: books_detail
SELECT book_id, title FROM books_detail WHERE available_copies > 0 ORDER BY lower(title), book_id
