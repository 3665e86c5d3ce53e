-- uses: import_cells
WITH typed AS (
    SELECT row_id AS row_no, table_name AS target_table, map_from_entries(list((column_name, text))) AS cells,
           (count(*) FILTER (is_default))::INTEGER AS defaults_used
    FROM import_cells GROUP BY row_id, table_name
)
SELECT row_no, target_table, cells['total_copies']::INTEGER AS total_copies,
       cells['available_copies']::INTEGER AS available_copies, cells['member_type'] AS member_type,
       cells['join_date']::DATE AS join_date, cells['is_active']::BOOLEAN AS is_active,
       cells['borrow_date']::DATE AS borrow_date, cells['status'] AS status,
       cells['fine_amount']::DECIMAL(18, 2) AS fine_amount, cells['paid_status']::BOOLEAN AS paid_status, defaults_used
FROM typed
