-- uses: loan_states
SELECT seq, borrow_id, book_id, state, is_open, days_overdue,
       coalesce(total_copies::BIGINT - available_copies, 9223372036854775807) AS room,
       10 * greatest(days_overdue, 0) AS fine,
       fine <= 999999 AND (fine = 0 OR fined.borrow_id IS NULL) AS fine_fits,
       seq = min(seq) OVER (PARTITION BY borrow_id) AS is_first
FROM (SELECT DISTINCT seq, borrow_id FROM requests WHERE kind = 'return')
LEFT JOIN loan_states USING (borrow_id)
LEFT JOIN books USING (book_id)
LEFT JOIN (SELECT DISTINCT borrow_id FROM fines) AS fined USING (borrow_id)
