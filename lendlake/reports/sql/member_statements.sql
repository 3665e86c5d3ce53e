-- uses: loan_states
WITH loans AS (
    SELECT member_id, count(*) AS loans, count(*) FILTER (is_open) AS still_out,
           count(*) FILTER (is_open AND days_overdue >= 0) AS past_due, max(borrow_date) AS last_borrow_date,
           sum(days_overdue) FILTER (is_open AND days_overdue >= 0) AS late_days
    FROM loan_states GROUP BY member_id
), charges AS (
    SELECT member_id, sum(fine_amount) AS total, sum(fine_amount) FILTER (NOT paid_status) AS pending
    FROM fines JOIN borrowings USING (borrow_id) GROUP BY member_id
)
SELECT member_id, full_name, coalesce(loans, 0) AS loan_count, coalesce(still_out, 0) AS open_loans,
       coalesce(past_due, 0) AS past_due_loans, last_borrow_date,
       coalesce(total, 0)::DECIMAL(18, 2) AS total_fine, coalesce(pending, 0)::DECIMAL(18, 2) AS pending_fine,
       (10 * coalesce(late_days, 0))::DECIMAL(18, 2) AS accruing_fine
FROM members LEFT JOIN loans USING (member_id) LEFT JOIN charges USING (member_id)
