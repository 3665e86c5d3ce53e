SELECT category_id, category_name FROM categories ORDER BY lower(category_name), category_id
