-- uses: active_borrowings
SELECT borrow_id, member_name, book_title,
       strftime(borrow_date, '%d %b %Y') AS borrow_text, strftime(due_date, '%d %b %Y') AS due_text,
       if(days_overdue > 0, days_overdue || ' days', 'On time') AS overdue_text,
       if(days_overdue > 0, days_overdue || 'd late', 'On time') AS late_text
FROM active_borrowings
