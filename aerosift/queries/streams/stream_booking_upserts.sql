SELECT booking_id, row_id AS raw_booking_id, passenger_id, flight_id, booked_on AS booking_date,
       status, seat_number, version_count
FROM booking_verdicts
WHERE category IS NULL
