SELECT author_id, first_name || ' ' || last_name AS name FROM authors ORDER BY lower(last_name), author_id
