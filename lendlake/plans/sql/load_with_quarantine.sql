-- uses: import_cells, check_not_null, check_widths, check_domains, check_foreign_keys, examined_keys, last_ids
WITH screened AS (
    SELECT row_no, target_table, CASE
        WHEN row_no NOT IN (SELECT row_id FROM import_cells) THEN 'UNREADABLE'
        WHEN row_no IN (SELECT row_id FROM check_not_null WHERE origin = 'import') THEN 'NULL_VALUE'
        WHEN row_no IN (SELECT row_id FROM check_widths WHERE origin = 'import') THEN 'TOO_WIDE'
        WHEN row_no IN (SELECT row_id FROM check_domains WHERE origin = 'import') THEN 'DOMAIN'
        WHEN row_no IN (SELECT row_id FROM check_foreign_keys WHERE origin = 'import') THEN 'NO_PARENT' END AS fault
    FROM import_rows
), latecomers AS (
    SELECT origin, row_id FROM examined_keys
    WHERE origin = 'stored' OR row_id IN (SELECT row_no FROM screened WHERE fault IS NULL)
    QUALIFY row_number() OVER (PARTITION BY table_name, key_name, key_value ORDER BY origin DESC, row_id) > 1
), decided AS (
    SELECT *, coalesce(fault, if(
        row_no IN (SELECT row_id FROM latecomers WHERE origin = 'import'), 'DUPLICATE', 'LOADED')) AS outcome
    FROM screened
)
SELECT row_no, target_table, outcome,
       CASE WHEN outcome = 'LOADED' THEN
           last_id + row_number() OVER (PARTITION BY target_table, outcome ORDER BY row_no) END AS new_id
FROM decided LEFT JOIN last_ids ON table_name = target_table
