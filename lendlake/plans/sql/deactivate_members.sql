-- uses: decided_member_updates
SELECT seq, member_id, if(reason = 'BAD_REQUEST', 'ERROR', 'SUCCESS') AS result, reason,
       CASE WHEN reason = 'OK' THEN members.is_active AND seq = min(seq) OVER (PARTITION BY member_id) END AS was_active
FROM decided_member_updates LEFT JOIN members USING (member_id)
WHERE kind = 'deactivate_member'
