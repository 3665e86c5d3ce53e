-- uses: member_states, register_members
SELECT member_id, contact.full_name, email, contact.phone, contact.address, member_type, join_date,
       member_states.is_active, if(seq IS NULL, 'unchanged', 'edited') AS change_type
FROM member_states JOIN members USING (member_id)
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY seq DESC NULLS LAST) = 1
UNION ALL
SELECT * EXCLUDE (seq, result, reason), 'added' FROM register_members WHERE reason = 'OK'
