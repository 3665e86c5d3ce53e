-- uses: fines_ledger
SELECT fine_id, full_name, title, strftime(due_date, '%d %b %Y') AS due_text,
       'Rs. ' || round(fine_amount)::BIGINT AS amount_text, if(paid_status, 'Paid', 'Unpaid') AS status_text,
       coalesce(strftime(paid_date, '%d %b %Y'), '–') AS paid_text
FROM fines_ledger
