WITH marked AS (
    SELECT booking_id, total_payment_amount,
           airline IN ('Veldrani Air', 'Kestavo Wings') AS airline,
           booking_date BETWEEN DATE '2025-03-01' AND DATE '2025-08-31' AS dates,
           route IN ('QXA->XXA', 'XXA->QXA') AS route,
           payment_count > 0 AS category
    FROM fact_bookings
), selected AS (
    SELECT * FROM (
        UNPIVOT (SELECT *, airline AND dates AND route AND category AS combined FROM marked)
        ON airline, dates, route, category, combined INTO NAME selection VALUE is_selected)
    WHERE is_selected
), totals AS (
    SELECT selection, count(booking_id) AS total_bookings,
           (SELECT count(*) FROM dim_passengers) AS total_passengers,
           (SELECT count(*) FROM dim_flights) AS total_flights,
           coalesce(sum(total_payment_amount), 0)::DECIMAL(24, 2) AS total_revenue
    FROM (VALUES ('airline'), ('dates'), ('route'), ('category'), ('combined')) saved(selection)
    LEFT JOIN selected USING (selection)
    GROUP BY selection
)
SELECT *, coalesce(total_revenue::DOUBLE / nullif(total_bookings, 0), 0) AS average_booking_value,
       coalesce(total_revenue::DOUBLE / nullif(total_passengers, 0), 0) AS revenue_per_passenger
FROM totals
