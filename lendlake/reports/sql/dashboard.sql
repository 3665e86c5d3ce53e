-- uses: loan_states
SELECT (SELECT count(*) FROM books) AS total_books,
       (SELECT count(*) FILTER (is_active) FROM members) AS active_members,
       count(*) FILTER (state = 'borrowed') AS currently_borrowed,
       count(*) FILTER (state = 'overdue' OR is_open AND days_overdue >= 0) AS overdue_count,
       (SELECT coalesce(sum(fine_amount) FILTER (NOT paid_status), 0) FROM fines)::DECIMAL(18, 2) AS pending_fines
FROM loan_states
