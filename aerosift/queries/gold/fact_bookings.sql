SELECT booking_id, passenger_id, flight_id, airline, source, destination, booking_date,
       year(booking_date)::INTEGER AS booking_year, month(booking_date)::INTEGER AS booking_month,
       monthname(booking_date) AS booking_month_name, day(booking_date)::INTEGER AS booking_day,
       status, seat_number, departure_time, arrival_time, duration_minutes, flight_date, route,
       age_group AS passenger_age_group, payment_count, total_payment_amount,
       payment_method_summary, payment_category,
       if(route IS NULL, 'UNMATCHED_FLIGHT', 'MATCHED') AS flight_match_status
FROM clean_bookings
JOIN booking_payment_summary USING (booking_id)
LEFT JOIN dim_flights USING (flight_id)
LEFT JOIN dim_passengers USING (passenger_id)
