-- uses: books_detail
SELECT term, books_detail.*
FROM books_detail
JOIN (VALUES ('STONE', 'stone'), ('the%of', 'the.*of'), ('100[%]', '100%'), ('990-[^0-7]-_5', '990-[^0-7]-.5'),
             ('études', 'études'), ('\', '\\')) AS terms(term, regex)
  ON len(list_filter([title, author_name, category_name, isbn], lambda text: regexp_matches(lower(text), regex, 's'))) > 0
