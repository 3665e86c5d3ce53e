-- uses: loan_states
SELECT borrow_id, book_id, member_id, borrow_date, due_date, return_date, if(changed, 'Overdue', status) AS status, changed
FROM (SELECT *, state = 'borrowed' AND days_overdue >= 0 AS changed FROM loan_states)
