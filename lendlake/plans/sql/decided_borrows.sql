-- uses: typed_requests
WITH asked AS (
    SELECT seq, error, book_id, member_id, due_days, books.available_copies, members.is_active IS TRUE AS may_borrow,
           due_days BETWEEN DATE '1753-01-01' - DATE '2024-03-15' AND DATE '9999-12-31' - DATE '2024-03-15' AS in_range
    FROM typed_requests LEFT JOIN books USING (book_id) LEFT JOIN members USING (member_id)
    WHERE kind = 'borrow'
)
SELECT *, CASE
    WHEN error IS NOT NULL THEN 'BAD_REQUEST'
    WHEN coalesce(available_copies, 0) <= count(*) FILTER (may_borrow AND in_range) OVER earlier THEN 'NO_COPIES'
    WHEN NOT may_borrow THEN 'MEMBER_INACTIVE'
    WHEN NOT in_range THEN 'BAD_DUE_DATE'
    ELSE 'OK' END AS reason
FROM asked
WINDOW earlier AS (PARTITION BY book_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
