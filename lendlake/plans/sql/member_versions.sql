-- uses: member_states
WITH changes AS (
    FROM member_states
    QUALIFY (contact, is_active) IS DISTINCT FROM
            lag((contact, is_active)) OVER (PARTITION BY member_id ORDER BY seq NULLS FIRST)
)
SELECT member_id, (row_number() OVER history - 1)::INTEGER AS version_no, contact.*, is_active, seq AS from_seq,
       lead(seq) OVER history AS to_seq, to_seq IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY member_id ORDER BY seq NULLS FIRST)
