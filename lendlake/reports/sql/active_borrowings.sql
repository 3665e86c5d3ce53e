-- uses: loan_states
SELECT borrow_id, full_name AS member_name, email, member_type, title AS book_title, isbn,
       borrow_date, due_date, days_overdue, status
FROM loan_states JOIN members USING (member_id) JOIN books USING (book_id)
WHERE is_open
ORDER BY due_date, borrow_id
