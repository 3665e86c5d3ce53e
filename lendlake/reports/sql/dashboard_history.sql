-- uses: days_on_loan
WITH days AS (
    SELECT unnest(generate_series(DATE '2022-01-01', DATE '2024-03-15', INTERVAL 1 DAY))::DATE AS report_date
)
SELECT report_date,
       (SELECT count(*) FROM borrowings WHERE borrow_date = report_date) AS loans_started,
       (SELECT count(*) FROM days_on_loan WHERE day = report_date) AS loans_out,
       (SELECT count(*) FROM days_on_loan WHERE day = report_date AND due_date <= day) AS loans_past_due,
       (SELECT coalesce(sum(fine_amount), 0) FROM fines JOIN borrowings USING (borrow_id)
        WHERE return_date <= report_date AND (NOT paid_status OR report_date < paid_date))::DECIMAL(18, 2) AS pending_fines
FROM days
