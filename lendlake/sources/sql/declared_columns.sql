SELECT * FROM (VALUES
    ('authors', 'author_id', 'bigint', 'id', NULL, NULL, NULL),
    ('authors', 'first_name', 'string', 'mandatory', 50, NULL, NULL),
    ('authors', 'last_name', 'string', 'mandatory', 50, NULL, NULL),
    ('authors', 'country', 'string', 'optional', 50, NULL, NULL),
    ('categories', 'category_id', 'bigint', 'id', NULL, NULL, NULL),
    ('categories', 'category_name', 'string', 'mandatory', 100, NULL, NULL),
    ('categories', 'description', 'string', 'optional', 255, NULL, NULL),
    ('books', 'book_id', 'bigint', 'id', NULL, NULL, NULL),
    ('books', 'isbn', 'string', 'mandatory', 20, NULL, NULL),
    ('books', 'title', 'string', 'mandatory', 200, NULL, NULL),
    ('books', 'author_id', 'bigint', 'mandatory', NULL, NULL, 'authors'),
    ('books', 'category_id', 'bigint', 'mandatory', NULL, NULL, 'categories'),
    ('books', 'publish_year', 'int', 'optional', NULL, NULL, NULL),
    ('books', 'total_copies', 'int', 'mandatory', NULL, '1', NULL),
    ('books', 'available_copies', 'int', 'mandatory', NULL, '1', NULL),
    ('books', 'shelf_location', 'string', 'optional', 20, NULL, NULL),
    ('members', 'member_id', 'bigint', 'id', NULL, NULL, NULL),
    ('members', 'full_name', 'string', 'mandatory', 100, NULL, NULL),
    ('members', 'email', 'string', 'mandatory', 100, NULL, NULL),
    ('members', 'phone', 'string', 'optional', 20, NULL, NULL),
    ('members', 'address', 'string', 'optional', 255, NULL, NULL),
    ('members', 'member_type', 'string', 'mandatory', 20, 'Student', NULL),
    ('members', 'join_date', 'date', 'mandatory', NULL, '2024-03-15', NULL),
    ('members', 'is_active', 'boolean', 'mandatory', NULL, '1', NULL),
    ('borrowings', 'borrow_id', 'bigint', 'id', NULL, NULL, NULL),
    ('borrowings', 'book_id', 'bigint', 'mandatory', NULL, NULL, 'books'),
    ('borrowings', 'member_id', 'bigint', 'mandatory', NULL, NULL, 'members'),
    ('borrowings', 'borrow_date', 'date', 'mandatory', NULL, '2024-03-15', NULL),
    ('borrowings', 'due_date', 'date', 'mandatory', NULL, NULL, NULL),
    ('borrowings', 'return_date', 'date', 'optional', NULL, NULL, NULL),
    ('borrowings', 'status', 'string', 'mandatory', 20, 'Borrowed', NULL),
    ('fines', 'fine_id', 'bigint', 'id', NULL, NULL, NULL),
    ('fines', 'borrow_id', 'bigint', 'mandatory', NULL, NULL, 'borrowings'),
    ('fines', 'fine_amount', 'decimal(8,2)', 'mandatory', NULL, '0', NULL),
    ('fines', 'paid_status', 'boolean', 'mandatory', NULL, '0', NULL),
    ('fines', 'paid_date', 'date', 'optional', NULL, NULL, NULL)
) AS declared(table_name, column_name, data_type, role, width, default_text, parent)
