SELECT *, lower(rtrim(status, ' ')) AS state, state IN ('borrowed', 'overdue') AS is_open,
       (DATE '2024-03-15' - due_date)::INTEGER AS days_overdue
FROM borrowings
