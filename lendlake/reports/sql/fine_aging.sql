SELECT coalesce(lower(rtrim(members.member_type, ' ')), 'unknown') AS member_type,
       CASE WHEN return_date IS NULL THEN 'unknown'
            WHEN DATE '2024-03-15' - return_date <= 30 THEN '0-30'
            WHEN DATE '2024-03-15' - return_date <= 90 THEN '31-90'
            WHEN DATE '2024-03-15' - return_date <= 365 THEN '91-365'
            ELSE '366+' END AS age_band,
       count(*) AS fine_count, sum(fine_amount)::DECIMAL(18, 2) AS pending_fine
FROM fines LEFT JOIN borrowings USING (borrow_id) LEFT JOIN members USING (member_id)
WHERE NOT paid_status
GROUP BY ALL
