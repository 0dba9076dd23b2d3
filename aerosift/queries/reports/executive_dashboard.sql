WITH cards AS (
    SELECT count(*)::DOUBLE AS total_bookings,
           (SELECT count(*)::DOUBLE FROM dim_passengers) AS total_passengers,
           (SELECT count(*)::DOUBLE FROM dim_flights) AS total_flights,
           coalesce(sum(total_payment_amount), 0)::DOUBLE AS total_revenue
    FROM fact_bookings
), all_cards AS (
    SELECT *, coalesce(total_revenue / nullif(total_bookings, 0), 0) AS average_booking_value,
           coalesce(total_revenue / nullif(total_passengers, 0), 0) AS revenue_per_passenger
    FROM cards
)
SELECT visual, NULL::VARCHAR AS label, measure_value
FROM (UNPIVOT all_cards ON COLUMNS(*) INTO NAME visual VALUE measure_value)
UNION ALL SELECT 'bookings_by_date', booking_date::VARCHAR, count(*) FROM fact_bookings GROUP BY 2
UNION ALL SELECT 'bookings_by_airline', airline, count(*) FROM fact_bookings GROUP BY 2
UNION ALL SELECT 'bookings_by_route', route, count(*) FROM fact_bookings GROUP BY 2
UNION ALL SELECT 'bookings_by_status', status, count(*) FROM fact_bookings GROUP BY 2
UNION ALL SELECT 'passengers_by_age_group', age_group, count(*) FROM dim_passengers GROUP BY 2
UNION ALL
SELECT 'revenue_by_date', booking_date::VARCHAR, sum(total_payment_amount)
FROM fact_bookings GROUP BY 2
UNION ALL
SELECT 'revenue_by_payment_category', payment_category, sum(total_payment_amount)
FROM fact_bookings GROUP BY 2
