-- uses: edited_books
SELECT book_id, title, shelf_location, total_copies, available_copies, last_seq FROM edited_books
