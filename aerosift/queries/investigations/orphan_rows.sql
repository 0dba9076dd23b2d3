WITH lost AS (
    SELECT 'bookings_to_flights' AS relationship, booking_id AS child_id, flight_id AS missing_id,
           flight_id IN (SELECT flight_id FROM flight_rows) AS came
    FROM clean_bookings ANTI JOIN clean_flights USING (flight_id)
    UNION ALL
    SELECT 'bookings_to_passengers', booking_id, passenger_id,
           passenger_id IN (SELECT passenger_id FROM passenger_rows)
    FROM clean_bookings ANTI JOIN clean_passengers USING (passenger_id)
    UNION ALL
    SELECT 'payments_to_bookings', payment_id, booking_id,
           booking_id IN (SELECT booking_id FROM booking_rows)
    FROM clean_payments ANTI JOIN clean_bookings USING (booking_id)
)
SELECT relationship, child_id, missing_id, if(came, 'QUARANTINED', 'NEVER_DELIVERED') AS cause
FROM lost
WHERE missing_id IS NOT NULL
