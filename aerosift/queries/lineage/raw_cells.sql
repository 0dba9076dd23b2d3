-- Every business cell of every raw row, with its stripped text.
WITH sheets AS (
    SELECT 'flights' AS entity_name, raw_flight_id AS row_id, run_id,
           ['flight_id', 'airline', 'source', 'destination', 'departure_time', 'arrival_time',
            'duration'] AS names,
           [flight_id, airline, source, destination, departure_time, arrival_time,
            duration] AS cells
    FROM raw_flights
    UNION ALL
    SELECT 'bookings', raw_booking_id, run_id,
           ['booking_id', 'passenger_id', 'flight_id', 'booking_date', 'status', 'passport_number',
            'seat_number', 'emergency_contact_name', 'emergency_contact_phone'],
           [booking_id, passenger_id, flight_id, booking_date, status, passport_number,
            seat_number, emergency_contact_name, emergency_contact_phone]
    FROM raw_bookings
    UNION ALL
    SELECT 'passengers', raw_passenger_id, run_id,
           ['passenger_id', 'first_name', 'last_name', 'age', 'gender', 'email', 'phone',
            'aadhaar_id', 'date_of_birth'],
           [passenger_id, first_name, last_name, age, gender, email, phone,
            aadhaar_id, date_of_birth]
    FROM raw_passengers
    UNION ALL
    SELECT 'payments', raw_payment_row_id, run_id,
           ['payment_id', 'booking_id', 'amount', 'payment_method'],
           [payment_id, booking_id, amount, payment_method]
    FROM raw_payments
), listed AS (
    SELECT entity_name, row_id, run_id, generate_subscripts(names, 1) AS position,
           unnest(names) AS column_name, unnest(cells) AS cell
    FROM sheets
)
SELECT *,
       nullif(regexp_replace(cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '') AS stripped
FROM listed
