-- uses: guarded_deletions
SELECT seq, book_id, if(guard <> 'NO_MATCH', 'ERROR', 'SUCCESS') AS result,
       coalesce(guard, if(seq = min(seq) OVER (PARTITION BY book_id), 'OK', 'NO_MATCH')) AS reason
FROM guarded_deletions
