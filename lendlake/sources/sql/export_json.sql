-- uses: fines_ledger
SELECT fine_id, format(
    '{{"FineID":{},"FullName":{},"Title":{},"FineAmount":{},"PaidStatus":{},"PaidDate":"{}","BorrowDate":"{}","DueDate":"{}"}}',
    fine_id, to_json(full_name), to_json(title), fine_amount::VARCHAR, paid_status,
    concat(paid_date || 'T00:00:00'), borrow_date || 'T00:00:00', due_date || 'T00:00:00') AS json_text
FROM fines_ledger
