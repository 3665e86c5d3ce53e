-- uses: request_bodies
SELECT seq, kind, rule
FROM request_bodies
JOIN (VALUES ('add_book', 'isbn', 'isbn_required'), ('add_book', 'title', 'title_required'),
             ('add_member', 'fullName', 'name_required'), ('add_member', 'email', 'email_required'),
             ('borrow', 'bookId', 'book_required'), ('borrow', 'memberId', 'member_required')
     ) AS rules(kind, key, rule) USING (kind)
WHERE sent IS NOT NULL AND concat(sent ->> key) = ''
UNION ALL
SELECT seq, kind, 'due_days_range'
FROM request_bodies
WHERE kind = 'borrow' AND NOT regexp_full_match(sent ->> 'dueDays', ' *\+?0*([1-9]|[1-5][0-9]|60) *')
