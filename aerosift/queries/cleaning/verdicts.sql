-- What became of every raw row. Accepted rows have no category.
SELECT 'flights' AS entity_name, row_id, run_id, flight_id AS record_identifier, category
FROM flight_verdicts
UNION ALL SELECT 'bookings', row_id, run_id, booking_id, category FROM booking_verdicts
UNION ALL SELECT 'passengers', row_id, run_id, passenger_id, category FROM passenger_verdicts
UNION ALL SELECT 'payments', row_id, run_id, payment_id, category FROM payment_verdicts
