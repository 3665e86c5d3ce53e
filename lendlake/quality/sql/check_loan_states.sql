-- uses: loan_states
SELECT borrow_id, rule
FROM (
    SELECT borrow_id,
           state = 'borrowed' AND days_overdue >= 0 AS stale_status,
           state = 'overdue' AND days_overdue < 0 AS overdue_too_early,
           state = 'returned' AND return_date IS NULL AS returned_without_date,
           is_open AND return_date IS NOT NULL AS open_with_return_date,
           return_date < borrow_date AS returned_before_borrowed,
           due_date < borrow_date AS due_before_borrowed
    FROM loan_states
) UNPIVOT (is_broken FOR rule IN (COLUMNS(* EXCLUDE (borrow_id))))
WHERE is_broken
