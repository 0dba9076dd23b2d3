SELECT 'clean_flights' AS export_name,
       'flight_id,airline,source,destination,departure_time,arrival_time,duration_minutes' AS header,
       count(*) AS row_count, 7 * count(*) AS filled_cells
FROM clean_flights
UNION ALL
SELECT 'clean_bookings', 'booking_id,passenger_id,flight_id,booking_date,status,seat_number',
       count(*),
       2 * count(*) + count(passenger_id) + count(flight_id) + count(status) + count(seat_number)
FROM clean_bookings
UNION ALL
SELECT 'clean_payments', 'payment_id,booking_id,amount,payment_method,source_key_missing',
       count(*), 3 * count(*) + count(amount) + count(payment_method)
FROM clean_payments
UNION ALL
SELECT 'clean_passengers', 'passenger_id,age,age_group,gender,date_of_birth',
       count(*), 3 * count(*) + count(gender) + count(date_of_birth)
FROM dim_passengers
