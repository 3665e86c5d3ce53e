SELECT min(title) AS title, count(*) AS times_borrowed
FROM borrowings JOIN books USING (book_id)
GROUP BY lower(rtrim(books.title, ' '))
ORDER BY 2 DESC, 1
