-- uses: last_ids, books_detail, active_borrowings, catalog_report, member_history, overdue_report, most_borrowed_titles, fine_summary, repeat_borrowers, never_borrowed, below_average_stock
SELECT 'table' AS object_type, table_name AS object_name, row_count FROM last_ids
UNION ALL SELECT 'view', 'books_detail', count(*) FROM books_detail
UNION ALL SELECT 'view', 'active_borrowings', count(*) FROM active_borrowings
UNION ALL SELECT 'report', 'catalog_report', count(*) FROM catalog_report
UNION ALL SELECT 'report', 'member_history', count(*) FROM member_history
UNION ALL SELECT 'report', 'overdue_report', count(*) FROM overdue_report
UNION ALL SELECT 'report', 'most_borrowed_titles', count(*) FROM most_borrowed_titles
UNION ALL SELECT 'report', 'fine_summary', count(*) FROM fine_summary
UNION ALL SELECT 'report', 'repeat_borrowers', count(*) FROM repeat_borrowers
UNION ALL SELECT 'report', 'never_borrowed', count(*) FROM never_borrowed
UNION ALL SELECT 'report', 'below_average_stock', count(*) FROM below_average_stock
