-- uses: asked_returns
WITH queued AS (
    SELECT *, room > count(*) FILTER (is_open AND is_first AND fine_fits)
               OVER (PARTITION BY book_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS has_room
    FROM asked_returns
), decided AS (
    SELECT *, CASE
        WHEN borrow_id IS NULL THEN 'BAD_REQUEST'
        WHEN is_open IS NOT TRUE OR NOT is_first AND first_value(has_room AND fine_fits) OVER loan THEN 'NOT_RETURNABLE'
        WHEN NOT has_room THEN 'COPIES_CHECK'
        WHEN NOT fine_fits THEN 'FINE_REFUSED'
        ELSE 'OK' END AS reason
    FROM queued WINDOW loan AS (PARTITION BY borrow_id ORDER BY seq)
)
SELECT seq, borrow_id, if(reason = 'OK', 'SUCCESS', 'ERROR') AS result, reason,
       CASE WHEN reason = 'OK' THEN fine END::DECIMAL(8, 2) AS fine_amount,
       CASE WHEN reason = 'OK' AND fine > 0 THEN
           (SELECT coalesce(max(fine_id), 0) FROM fines) + row_number() OVER (PARTITION BY reason, fine > 0 ORDER BY seq)
       END AS fine_id
FROM decided
