SELECT title FROM books ANTI JOIN borrowings USING (book_id)
