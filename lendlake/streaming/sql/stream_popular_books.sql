SELECT date_trunc('week', borrow_date)::DATE AS week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, book_id)::INTEGER AS book_rank,
       book_id, title, count(*) AS times_borrowed
FROM borrowings JOIN books USING (book_id)
GROUP BY week_start, book_id, title
QUALIFY book_rank <= 10
