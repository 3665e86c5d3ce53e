SELECT min(title) AS title, min(first_name || ' ' || last_name) AS author, count(*) AS times_borrowed
FROM borrowings JOIN books USING (book_id) JOIN authors USING (author_id)
GROUP BY lower(rtrim(books.title, ' ')), lower(rtrim(first_name, ' ')), lower(rtrim(last_name, ' '))
ORDER BY 3 DESC, 1, 2
