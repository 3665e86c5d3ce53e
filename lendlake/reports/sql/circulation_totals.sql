WITH loans AS (
    SELECT date_trunc('month', borrow_date)::DATE AS month_start, category_id,
           lower(rtrim(member_type, ' ')) AS member_type, member_id, return_date > due_date AS is_late,
           (SELECT sum(fine_amount) FROM fines WHERE fines.borrow_id = borrowings.borrow_id) AS fined
    FROM borrowings JOIN books USING (book_id) JOIN members USING (member_id)
)
SELECT (3 - grouping(month_start) - grouping(category_id) - grouping(member_type))::INTEGER AS group_level,
       month_start, category_id, member_type, count(*) AS loan_count, count(DISTINCT member_id) AS borrower_count,
       count(*) FILTER (is_late) AS late_returns, coalesce(sum(fined), 0)::DECIMAL(18, 2) AS total_fine
FROM loans
GROUP BY ROLLUP (month_start, category_id, member_type)
HAVING count(*) > 0
