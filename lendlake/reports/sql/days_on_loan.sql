-- uses: loan_states
SELECT book_id, due_date,
       borrow_date + unnest(range(least(coalesce(return_date, DATE '2024-03-16'), DATE '2024-03-16') - borrow_date))::INTEGER AS day
FROM loan_states
WHERE return_date IS NOT NULL OR state <> 'returned'
