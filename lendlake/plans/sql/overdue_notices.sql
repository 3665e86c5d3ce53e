-- uses: loan_states
SELECT member_id, full_name, email, count(*) AS loan_count, max(days_overdue) AS max_days_overdue,
       (10 * sum(days_overdue))::DECIMAL(18, 2) AS accruing_fine,
       string_agg(title || ' (' || days_overdue || ' days)', '; ' ORDER BY due_date, borrow_id) AS item_list
FROM loan_states JOIN members USING (member_id) JOIN books USING (book_id)
WHERE is_open AND days_overdue >= 0
GROUP BY member_id, full_name, email
