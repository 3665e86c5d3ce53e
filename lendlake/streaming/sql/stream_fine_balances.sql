WITH owned AS (
    SELECT member_id, fine_amount, paid_status,
           EXISTS (FROM requests WHERE kind = 'pay' AND requests.fine_id = fines.fine_id) AS has_payment
    FROM fines JOIN borrowings USING (borrow_id)
)
SELECT member_id, sum(fine_amount)::DECIMAL(18, 2) AS total_fine,
       sum(if(NOT paid_status AND has_payment, fine_amount, 0))::DECIMAL(18, 2) AS collected_fine,
       sum(if(paid_status OR has_payment, 0, fine_amount))::DECIMAL(18, 2) AS pending_fine
FROM owned
GROUP BY member_id
