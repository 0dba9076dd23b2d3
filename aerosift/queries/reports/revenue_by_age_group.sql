SELECT age_group, gender, count(DISTINCT passenger_id) AS total_passengers,
       count(DISTINCT fact_bookings.passenger_id) AS booked_passengers,
       count(booking_id) AS total_bookings,
       coalesce(sum(total_payment_amount), 0)::DECIMAL(24, 2) AS total_revenue,
       total_revenue::DOUBLE / greatest(total_bookings, 1) AS average_booking_value,
       total_revenue::DOUBLE / total_passengers AS revenue_per_passenger
FROM dim_passengers LEFT JOIN fact_bookings USING (passenger_id)
GROUP BY age_group, gender
