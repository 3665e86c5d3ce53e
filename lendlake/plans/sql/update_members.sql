-- uses: decided_member_updates
WITH edits AS (
    SELECT *, arg_max(decided_member_updates, seq) FILTER (reason = 'OK') OVER (PARTITION BY member_id) AS last
    FROM decided_member_updates WHERE kind = 'edit_member'
)
SELECT seq, member_id, if(reason IN ('OK', 'NO_MATCH'), 'SUCCESS', 'ERROR') AS result, reason,
       coalesce(last.full_name, members.full_name) AS full_name, coalesce(last.phone, members.phone) AS phone,
       coalesce(last.address, members.address) AS address, coalesce(last.is_active, members.is_active) AS is_active
FROM edits LEFT JOIN members USING (member_id)
