-- uses: examined_cells
WITH examined AS (
    SELECT origin, table_name, row_id, map_from_entries(list((column_name, lower(rtrim(text, ' '))))) AS cells
    FROM examined_cells GROUP BY origin, table_name, row_id
)
SELECT origin, table_name, row_id,
       CASE WHEN cells['available_copies']::INTEGER NOT BETWEEN 0 AND cells['total_copies']::INTEGER THEN 'copies'
            WHEN cells['member_type'] NOT IN ('student', 'faculty', 'public') THEN 'member_type'
            WHEN cells['status'] NOT IN ('borrowed', 'returned', 'overdue') THEN 'status' END AS rule
FROM examined
WHERE rule IS NOT NULL
