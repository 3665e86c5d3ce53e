-- uses: typed_requests
SELECT seq, kind, member_id, full_name, phone, address, is_active IS TRUE AS is_active, CASE
    WHEN error IS NOT NULL THEN 'BAD_REQUEST'
    WHEN member_id NOT IN (SELECT member_id FROM members) THEN 'NO_MATCH'
    WHEN length(rtrim(full_name, ' ')) > 100 OR length(rtrim(phone, ' ')) > 20 OR length(rtrim(address, ' ')) > 255
        THEN 'TOO_LONG'
    ELSE 'OK' END AS reason
FROM typed_requests
WHERE kind IN ('edit_member', 'deactivate_member')
