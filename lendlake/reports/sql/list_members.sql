SELECT * EXCLUDE (address) FROM members ORDER BY lower(full_name), member_id
