SELECT title, available_copies FROM books
QUALIFY available_copies < trunc(avg(available_copies) OVER ())
