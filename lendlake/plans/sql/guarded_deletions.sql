-- uses: loan_states
SELECT DISTINCT seq, book_id, CASE
    WHEN book_id IS NULL THEN 'BAD_REQUEST'
    WHEN book_id NOT IN (SELECT book_id FROM books) THEN 'NO_MATCH'
    WHEN book_id IN (SELECT book_id FROM loan_states WHERE state = 'borrowed') THEN 'ON_LOAN'
    WHEN book_id IN (SELECT book_id FROM loan_states) THEN 'HAS_HISTORY' END AS guard
FROM requests
WHERE kind = 'delete_book'
