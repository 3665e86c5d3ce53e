-- uses: guarded_deletions
WITH named AS (
    SELECT DISTINCT book_id, guard, count(*) FILTER (guard <> 'NO_MATCH') OVER () > 0 AS is_cancelled
    FROM guarded_deletions WHERE book_id IS NOT NULL
)
SELECT book_id, coalesce(guard, if(is_cancelled, 'CANCELLED', 'OK')) AS reason, reason = 'OK' AS deleted,
       if(is_cancelled, 'ERROR', 'SUCCESS') AS result
FROM named
