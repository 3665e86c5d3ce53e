SELECT seq, fine_id, if(fine_id IS NULL, 'ERROR', 'SUCCESS') AS result,
       CASE WHEN fine_id IS NULL THEN 'BAD_REQUEST' WHEN fine_amount IS NULL THEN 'NO_MATCH' ELSE 'OK' END AS reason,
       fine_amount,
       CASE WHEN reason = 'OK' THEN paid_status OR seq > min(seq) OVER (PARTITION BY fine_id) END AS was_paid,
       CASE WHEN reason = 'OK' THEN DATE '2024-03-15' END AS paid_date
FROM (SELECT DISTINCT seq, fine_id FROM requests WHERE kind = 'pay') LEFT JOIN fines USING (fine_id)
