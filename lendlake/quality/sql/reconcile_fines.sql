-- uses: loan_states
WITH priced AS (
    SELECT borrow_id,
           if(state = 'returned' AND return_date > due_date, 10 * (return_date - due_date), 0)::DECIMAL(18, 2)
               AS expected_amount
    FROM loan_states
)
SELECT borrow_id, fine_id,
       CASE WHEN expected_amount IS NULL THEN 'NO_LOAN'
            WHEN fine_id IS NULL THEN if(expected_amount > 0, 'MISSING_FINE', NULL)
            WHEN expected_amount = 0 THEN 'UNFOUNDED_FINE'
            WHEN expected_amount <> fine_amount THEN 'WRONG_AMOUNT' END AS issue,
       expected_amount, fine_amount
FROM priced FULL JOIN fines USING (borrow_id)
WHERE issue IS NOT NULL
