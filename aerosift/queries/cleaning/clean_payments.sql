SELECT payment_key AS payment_id, booking_id,
       coalesce(round(exact_number, 2), imputed_amount)::DECIMAL(12, 2) AS amount,
       coalesce(payment_method, usual_method) AS payment_method,
       payment_verdicts.payment_id IS NULL AS source_key_missing, run_id, source_row_num
FROM payment_verdicts LEFT JOIN impute_payment_amounts ON row_id = raw_payment_row_id
WHERE category IS NULL
