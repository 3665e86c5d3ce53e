-- uses: decided_member_updates
WITH steps AS (
    SELECT member_id, NULL AS seq, struct_pack(full_name, phone, address) AS contact, is_active FROM members
    UNION ALL
    SELECT member_id, seq, CASE WHEN kind = 'edit_member' THEN struct_pack(full_name, phone, address) END, is_active
    FROM decided_member_updates WHERE reason = 'OK'
)
SELECT member_id, seq, last_value(contact IGNORE NULLS) OVER (PARTITION BY member_id ORDER BY seq NULLS FIRST) AS contact,
       is_active
FROM steps
