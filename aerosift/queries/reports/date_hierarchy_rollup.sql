WITH dated AS (
    SELECT strftime(booking_date, '%Y') AS y, y || '-Q' || quarter(booking_date) AS q,
           strftime(booking_date, '%Y-%m') AS m, booking_date::VARCHAR AS d, total_payment_amount
    FROM fact_bookings
)
SELECT ['ALL', 'YEAR', 'QUARTER', 'MONTH', 'DAY'][list_count([y, q, m, d]) + 1] AS drill_level,
       coalesce(d, m, q, y, 'ALL') AS period, count(*) AS booking_count,
       coalesce(sum(total_payment_amount), 0)::DECIMAL(24, 2) AS revenue,
       revenue::DOUBLE / greatest(booking_count, 1) AS average_booking_value
FROM dated
GROUP BY ROLLUP (y, q, m, d)
