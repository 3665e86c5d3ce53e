WITH keyed AS (
    SELECT book_id, total_copies, regexp_replace(upper(isbn), '[- ]', '', 'g') AS isbn_key,
           (SELECT count(*) FROM borrowings WHERE borrowings.book_id = books.book_id) AS loans
    FROM books
)
SELECT book_id, isbn_key, min(book_id) OVER same AS keep_book_id, count(*) OVER same AS group_size,
       (sum(total_copies) OVER same)::BIGINT AS group_copies, (sum(loans) OVER same)::BIGINT AS group_loans
FROM keyed
WHERE isbn_key <> ''
WINDOW same AS (PARTITION BY isbn_key)
QUALIFY group_size > 1
