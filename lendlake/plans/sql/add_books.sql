-- uses: screened_additions
WITH decided AS (
    SELECT *, coalesce(fault, if(
        isbn_key IN (SELECT lower(rtrim(isbn, ' ')) FROM books) OR seq > min(seq) OVER (PARTITION BY isbn_key, fault),
        'DUPLICATE_ISBN', 'OK')) AS reason
    FROM screened_additions
)
SELECT seq, 'SUCCESS' AS result, reason,
       (SELECT coalesce(max(book_id), 0) FROM books) + row_number() OVER (ORDER BY seq) AS book_id,
       isbn, total_copies AS available_copies
FROM decided WHERE reason = 'OK'
UNION ALL BY NAME
SELECT seq, 'ERROR' AS result, reason FROM decided WHERE reason <> 'OK'
