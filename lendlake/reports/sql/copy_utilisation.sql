-- uses: days_on_loan
WITH daily AS (
    SELECT book_id, day, count(*) AS lent FROM days_on_loan WHERE day >= DATE '2023-03-16' GROUP BY ALL
)
SELECT book_id, total_copies, coalesce(sum(lent), 0)::BIGINT AS loan_days, coalesce(max(lent), 0) AS peak_out,
       (count(*) FILTER (lent >= total_copies))::INTEGER AS days_all_out,
       CASE WHEN total_copies > 0 THEN loan_days / (366 * total_copies::BIGINT) END AS utilisation
FROM books LEFT JOIN daily USING (book_id)
GROUP BY book_id, total_copies
