SELECT booking_id, passenger_id, flight_id, booked_on AS booking_date, status,
       upper(passport_number) AS passport_number, seat_number, emergency_contact_name,
       emergency_contact_phone, run_id, source_row_num
FROM booking_verdicts
WHERE category IS NULL
