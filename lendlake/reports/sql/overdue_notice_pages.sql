-- uses: loan_states
WITH late AS (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY due_date, borrow_id) AS place
    FROM loan_states JOIN members USING (member_id) JOIN books USING (book_id)
    WHERE is_open AND days_overdue >= 0
)
SELECT member_id, full_name, email, (place + 19) // 20 AS page_no, count(*) AS loan_count,
       max(days_overdue) AS max_days_overdue, (10 * sum(days_overdue))::DECIMAL(18, 2) AS accruing_fine,
       string_agg(title || ' (' || days_overdue || ' days)', '; ' ORDER BY place) AS item_list
FROM late
GROUP BY member_id, full_name, email, page_no
