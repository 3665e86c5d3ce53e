-- uses: loan_states
SELECT full_name, email, phone, title, due_date, days_overdue
FROM loan_states JOIN members USING (member_id) JOIN books USING (book_id)
WHERE is_open AND days_overdue >= 0
ORDER BY days_overdue DESC, borrow_id
