WITH marked AS (
    SELECT flight_id, duration_minutes,
           airline IN ('Veldrani Air', 'Kestavo Wings') AS airline,
           flight_date BETWEEN DATE '2025-03-01' AND DATE '2025-08-31' AS dates,
           route IN ('QXA->XXA', 'XXA->QXA') AS route
    FROM dim_flights
), selected AS (
    SELECT * FROM (
        UNPIVOT (SELECT *, airline AND dates AND route AS combined FROM marked)
        ON airline, dates, route, combined INTO NAME selection VALUE is_selected)
    WHERE is_selected
), sales AS (
    SELECT flight_id, count(*) AS bookings, sum(total_payment_amount) AS revenue
    FROM fact_bookings
    GROUP BY ALL
), totals AS (
    SELECT selection, coalesce(sum(bookings), 0)::BIGINT AS total_bookings,
           (SELECT count(*) FROM dim_passengers) AS total_passengers,
           count(flight_id) AS total_flights,
           coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS total_revenue,
           avg(duration_minutes) AS average_duration
    FROM (VALUES ('airline'), ('dates'), ('route'), ('combined')) saved(selection)
    LEFT JOIN selected USING (selection)
    LEFT JOIN sales USING (flight_id)
    GROUP BY selection
)
SELECT * EXCLUDE (average_duration),
       coalesce(total_revenue::DOUBLE / nullif(total_bookings, 0), 0) AS average_booking_value,
       coalesce(total_revenue::DOUBLE / nullif(total_passengers, 0), 0) AS revenue_per_passenger,
       average_duration
FROM totals
