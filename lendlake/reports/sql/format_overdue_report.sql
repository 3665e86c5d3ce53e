-- uses: overdue_report
SELECT full_name, email, concat(phone) AS phone_text, title, strftime(due_date, '%d %b %Y') AS due_text,
       days_overdue || ' days' AS overdue_text
FROM overdue_report
