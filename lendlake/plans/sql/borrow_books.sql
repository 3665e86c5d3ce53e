-- uses: decided_borrows
SELECT seq, if(reason = 'OK', 'SUCCESS', 'ERROR') AS result, reason,
       CASE WHEN reason = 'OK' THEN
           (SELECT coalesce(max(borrow_id), 0) FROM borrowings) + row_number() OVER (PARTITION BY reason ORDER BY seq)
       END AS borrow_id,
       CASE WHEN reason = 'OK' THEN DATE '2024-03-15' + due_days END AS due_date
FROM decided_borrows
