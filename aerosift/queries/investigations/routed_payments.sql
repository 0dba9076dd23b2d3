SELECT payment_id, booking_id, source, destination, amount
FROM clean_payments JOIN clean_bookings USING (booking_id) JOIN clean_flights USING (flight_id)
WHERE amount IS NOT NULL
