SELECT fine_id, full_name, title, fine_amount, paid_status, paid_date, borrow_date, due_date
FROM fines JOIN borrowings USING (borrow_id) JOIN members USING (member_id) JOIN books USING (book_id)
ORDER BY paid_status, fine_id DESC
