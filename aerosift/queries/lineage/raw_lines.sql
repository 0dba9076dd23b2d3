-- The lineage of every raw row.
SELECT 'raw_flights' AS table_name, raw_flight_id AS row_id,
       run_id, batch_id, source_file, source_row_num, ingestion_timestamp
FROM raw_flights
UNION ALL
SELECT 'raw_bookings', raw_booking_id,
       run_id, batch_id, source_file, source_row_num, ingestion_timestamp
FROM raw_bookings
UNION ALL
SELECT 'raw_passengers', raw_passenger_id,
       run_id, batch_id, source_file, source_row_num, ingestion_timestamp
FROM raw_passengers
UNION ALL
SELECT 'raw_payments', raw_payment_row_id,
       run_id, batch_id, source_file, source_row_num, ingestion_timestamp
FROM raw_payments
