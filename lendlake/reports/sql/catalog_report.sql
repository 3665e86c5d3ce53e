-- uses: books_detail
SELECT title, author_name AS author, category_name, available_copies FROM books_detail
