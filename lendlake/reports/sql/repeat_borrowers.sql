SELECT full_name FROM members JOIN borrowings USING (member_id) GROUP BY member_id, full_name HAVING count(*) >= 2
