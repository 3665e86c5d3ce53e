SELECT book_id, isbn, title, first_name || ' ' || last_name AS author_name, category_name,
       publish_year, total_copies, available_copies, shelf_location,
       CASE WHEN available_copies > 0 THEN 'Available' ELSE 'Not Available' END AS availability
FROM books JOIN authors USING (author_id) JOIN categories USING (category_id)
ORDER BY lower(title), book_id
