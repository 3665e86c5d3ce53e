-- uses: decided_borrows
SELECT book_id, title, total_copies, count(*) FILTER (reason = 'OK') AS granted,
       count(*) FILTER (reason = 'NO_COPIES') AS unmet_requests,
       count(DISTINCT member_id) - count(DISTINCT member_id) FILTER (reason = 'OK') AS members_left_without
FROM decided_borrows JOIN books USING (book_id)
WHERE may_borrow AND reason IN ('OK', 'NO_COPIES')
GROUP BY book_id, title, total_copies
HAVING unmet_requests > 0
