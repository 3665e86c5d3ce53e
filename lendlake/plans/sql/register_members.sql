-- uses: typed_requests
WITH screened AS (
    SELECT *, lower(rtrim(email, ' ')) AS email_key, CASE
        WHEN error IS NOT NULL THEN 'BAD_REQUEST'
        WHEN length(rtrim(full_name, ' ')) > 100 OR length(rtrim(email, ' ')) > 100 OR length(rtrim(phone, ' ')) > 20
             OR length(rtrim(address, ' ')) > 255 OR length(rtrim(member_type, ' ')) > 20 THEN 'TOO_LONG'
        WHEN lower(rtrim(member_type, ' ')) NOT IN ('student', 'faculty', 'public') THEN 'BAD_TYPE' END AS fault
    FROM typed_requests WHERE kind = 'add_member'
), decided AS (
    SELECT *, coalesce(fault, if(
        email_key IN (SELECT lower(rtrim(email, ' ')) FROM members) OR seq > min(seq) OVER (PARTITION BY email_key, fault),
        'DUPLICATE_EMAIL', 'OK')) AS reason
    FROM screened
)
SELECT seq, 'SUCCESS' AS result, reason,
       (SELECT coalesce(max(member_id), 0) FROM members) + row_number() OVER (ORDER BY seq) AS member_id,
       full_name, email, phone, address, member_type, DATE '2024-03-15' AS join_date, true AS is_active
FROM decided WHERE reason = 'OK'
UNION ALL BY NAME
SELECT seq, 'ERROR' AS result, reason FROM decided WHERE reason <> 'OK'
