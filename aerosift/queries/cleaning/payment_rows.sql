SELECT row_id, run_id, source_row_num, raw AS sent,
       texts[1] AS payment_id, texts[2] AS booking_id, texts[3] AS amount,
       texts[4] AS payment_method, numbers[3] AS number,
       CASE WHEN abs(number) < 1e-13 THEN 0
            WHEN number IS NOT NULL THEN texts[3]::DECIMAL(30, 12) END AS exact_number
FROM raw_payments raw JOIN stripped_rows ON entity_name = 'payments' AND row_id = raw_payment_row_id
