-- uses: books_detail
SELECT book_id, title, concat(publish_year) AS year_text, available_copies || '/' || total_copies AS stock_text,
       concat(shelf_location) AS shelf_text, if(available_copies > 0, 'Available', 'Unavailable') AS availability_text
FROM books_detail
