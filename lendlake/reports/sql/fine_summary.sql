SELECT min(full_name) AS full_name, sum(fine_amount)::DECIMAL(18, 2) AS total_fine,
       coalesce(sum(fine_amount) FILTER (NOT paid_status), 0)::DECIMAL(18, 2) AS pending_fine
FROM fines JOIN borrowings USING (borrow_id) JOIN members USING (member_id)
GROUP BY lower(rtrim(members.full_name, ' '))
