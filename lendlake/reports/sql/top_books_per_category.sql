SELECT category_id, category_name,
       row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, book_id)::INTEGER AS book_rank,
       book_id, title, count(*) AS times_borrowed,
       count(*) / sum(count(*)) OVER (PARTITION BY category_id) AS loan_share
FROM borrowings JOIN books USING (book_id) JOIN categories USING (category_id)
GROUP BY category_id, category_name, book_id, title
QUALIFY book_rank <= 10
