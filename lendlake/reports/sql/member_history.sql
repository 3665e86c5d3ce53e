-- uses: borrowing_history
SELECT * EXCLUDE (borrow_id, return_date) FROM borrowing_history
