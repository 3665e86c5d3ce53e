-- uses: loan_states
SELECT borrow_id, book_id, member_id, due_date, CASE
    WHEN available_copies >= total_copies THEN 'COPIES_CHECK'
    WHEN days_overdue >= 100000 OR days_overdue > 0 AND borrow_id IN (SELECT borrow_id FROM fines) THEN 'FINE_REFUSED'
    END AS reason
FROM loan_states LEFT JOIN books USING (book_id)
WHERE is_open AND reason IS NOT NULL
