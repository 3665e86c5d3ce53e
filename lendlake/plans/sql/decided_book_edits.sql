-- uses: typed_requests
SELECT seq, book_id, sent.title, sent.shelf_location, sent.total_copies, CASE
    WHEN error IS NOT NULL THEN 'BAD_REQUEST'
    WHEN available_copies IS NULL THEN 'NO_MATCH'
    WHEN length(rtrim(sent.title, ' ')) > 200 OR length(rtrim(sent.shelf_location, ' ')) > 20 THEN 'TOO_LONG'
    WHEN sent.total_copies < available_copies THEN 'COPIES_CHECK'
    ELSE 'OK' END AS reason
FROM typed_requests AS sent LEFT JOIN books USING (book_id)
WHERE kind = 'edit_book'
