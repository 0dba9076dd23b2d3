SELECT 'flights' AS entity_name, row_id, 'FLIGHT_AIRLINE_PREFIX' AS rule_identifier,
       flight_id AS record_identifier, 'impute' AS action, NULL::VARCHAR AS before_value,
       carrier AS after_value, 0.95::DECIMAL(5, 4) AS confidence
FROM flight_verdicts
WHERE airline IS NULL
  AND (category IS NULL OR category IN ('invalid_flight_time', 'missing_airport'))
UNION ALL
SELECT 'passengers', row_id, 'PASSENGER_EMAIL_CASE', passenger_id, 'normalize', email,
       lower(email), NULL
FROM passenger_verdicts
WHERE category IS NULL AND email <> lower(email)
UNION ALL
SELECT 'bookings', row_id, 'BOOKING_PASSPORT_CASE', booking_id, 'normalize', passport_number,
       upper(passport_number), NULL
FROM booking_verdicts
WHERE flaw IS NULL AND passport_number <> upper(passport_number)
UNION ALL
SELECT 'bookings', row_id, 'BOOKING_CONFLICT_SELECTION', booking_id, 'select',
       version_count::VARCHAR, source_row_num::VARCHAR, NULL
FROM booking_verdicts
WHERE category IS NULL AND version_count > 1
UNION ALL
SELECT 'payments', row_id, rule_identifier, payment_id, 'impute', sent.amount,
       imputed_amount::VARCHAR, NULL
FROM payment_verdicts JOIN impute_payment_amounts ON row_id = raw_payment_row_id
WHERE category IS NULL AND rule_identifier IS NOT NULL
UNION ALL
SELECT 'payments', row_id, 'PAYMENT_SURROGATE_KEY', payment_key, 'generate', NULL, payment_key, NULL
FROM payment_verdicts
WHERE category IS NULL AND payment_id IS NULL
UNION ALL
SELECT 'payments', row_id, 'PAYMENT_METHOD_BATCH_MODE', payment_key, 'impute', NULL,
       usual_method, NULL
FROM payment_verdicts
WHERE category IS NULL AND payment_method IS NULL AND usual_method IS NOT NULL
