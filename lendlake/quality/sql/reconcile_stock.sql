-- uses: loan_states
SELECT book_id, total_copies, available_copies, count(*) FILTER (is_open) AS open_loans,
       available_copies + open_loans - total_copies AS drift, greatest(0, least(drift, open_loans)) AS blocked_returns
FROM books LEFT JOIN loan_states USING (book_id)
GROUP BY book_id, total_copies, available_copies
HAVING drift <> 0
