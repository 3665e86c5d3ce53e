-- uses: loan_states
SELECT borrow_id, days_overdue AS days_late, TRY_CAST(10 * days_overdue AS DECIMAL(8, 2)) AS fine_amount
FROM loan_states WHERE is_open AND days_overdue > 0
