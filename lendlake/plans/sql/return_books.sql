-- uses: asked_returns
WITH swept AS (
    SELECT *, (state = 'borrowed' AND (days_overdue < 0 OR seq <= coalesce(
               min(seq) FILTER (state = 'borrowed' AND room > 0 AND fine_fits) OVER (), seq))) IS TRUE AS returnable
    FROM asked_returns
), queued AS (
    SELECT *, room > count(*) FILTER (returnable AND is_first AND fine_fits)
               OVER (PARTITION BY book_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS has_room
    FROM swept
), decided AS (
    SELECT *, CASE
        WHEN borrow_id IS NULL THEN 'BAD_REQUEST'
        WHEN NOT returnable OR NOT is_first AND first_value(has_room AND fine_fits) OVER loan THEN 'NOT_RETURNABLE'
        WHEN NOT has_room THEN 'COPIES_CHECK'
        WHEN NOT fine_fits THEN 'FINE_REFUSED'
        ELSE 'OK' END AS reason
    FROM queued WINDOW loan AS (PARTITION BY borrow_id ORDER BY seq)
)
SELECT seq, borrow_id, if(reason = 'OK', 'SUCCESS', 'ERROR') AS result, reason,
       CASE WHEN reason = 'OK' THEN fine || '.00' END AS fine_text
FROM decided
