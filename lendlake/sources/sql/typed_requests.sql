-- uses: request_bodies
WITH kinds(kind, path, required, optional) AS (VALUES
    ('add_book', NULL, ['isbn', 'title', 'authorId', 'categoryId', 'publishYear', 'totalCopies', 'shelfLocation'], []),
    ('edit_book', 'book', ['title', 'shelfLocation', 'totalCopies'], []),
    ('delete_book', 'book', [], []),
    ('add_member', NULL, ['fullName', 'email'], ['phone', 'address', 'memberType']),
    ('edit_member', 'member', ['fullName', 'isActive'], ['phone', 'address']),
    ('deactivate_member', 'member', [], []),
    ('borrow', NULL, ['bookId', 'memberId'], ['dueDays']),
    ('return', 'loan', [], []),
    ('pay', 'fine', [], [])
), filled AS (
    SELECT *, map(required || optional, list_transform(required || optional, lambda key: coalesce(
               sent ->> key, MAP {'phone': '', 'address': '', 'memberType': 'Student', 'dueDays': '14'}[key]))) AS given
    FROM request_bodies LEFT JOIN kinds USING (kind)
), judged AS (
    SELECT *,
           [given['bookId'], given['memberId'], given['authorId'], given['categoryId']] AS ids,
           [given['dueDays'], given['publishYear'], given['totalCopies']] AS numbers,
           CASE WHEN required IS NULL THEN 'UNKNOWN_KIND'
                WHEN path IS NOT NULL
                     AND MAP {'book': book_id, 'member': member_id, 'loan': borrow_id, 'fine': fine_id}[path] IS NULL
                     THEN 'MISSING_ID'
                WHEN len(required) = 0 THEN NULL
                WHEN sent IS NULL THEN 'BAD_JSON'
                WHEN NOT required <@ json_keys(sent) THEN 'MISSING_KEY'
           END AS shape_error
    FROM filled
), checked AS (
    SELECT *, coalesce(shape_error, CASE WHEN len(
                  list_filter(ids || numbers, lambda text: NOT regexp_full_match(text, ' *[+-]?[0-9]+ *'))
                  || list_filter(ids, lambda text: text IS NOT NULL AND TRY_CAST(text AS BIGINT) IS NULL)
                  || list_filter(numbers, lambda text: text IS NOT NULL AND TRY_CAST(text AS INTEGER) IS NULL)
              ) > 0 THEN 'BAD_INTEGER' END) AS error,
           CASE WHEN error IS NULL THEN given END AS sound
    FROM judged
)
SELECT seq, requested_at, kind, error,
       if(path = 'book', book_id, sound['bookId']::BIGINT) AS book_id,
       if(path = 'member', member_id, sound['memberId']::BIGINT) AS member_id,
       if(path = 'loan', borrow_id, NULL) AS borrow_id, if(path = 'fine', fine_id, NULL) AS fine_id,
       sound['dueDays']::INTEGER AS due_days, sound['isbn'] AS isbn, sound['title'] AS title,
       sound['authorId']::BIGINT AS author_id, sound['categoryId']::BIGINT AS category_id,
       sound['publishYear']::INTEGER AS publish_year, sound['totalCopies']::INTEGER AS total_copies,
       sound['shelfLocation'] AS shelf_location, sound['fullName'] AS full_name, sound['email'] AS email,
       sound['phone'] AS phone, sound['address'] AS address, sound['memberType'] AS member_type,
       sound['isActive'] = '1' AS is_active
FROM checked
