SELECT member_id, full_name, concat(phone) AS phone_text, strftime(join_date, '%d %b %Y') AS joined_text,
       if(is_active, 'Active', 'Inactive') AS status_text
FROM members
