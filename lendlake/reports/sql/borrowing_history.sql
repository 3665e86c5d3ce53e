SELECT borrow_id, full_name, title, borrow_date, due_date, return_date, status
FROM borrowings JOIN members USING (member_id) JOIN books USING (book_id)
ORDER BY borrow_date DESC, borrow_id DESC
