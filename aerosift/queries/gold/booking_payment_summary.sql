SELECT booking_id, count(payment_id) AS payment_count,
       coalesce(sum(amount), 0)::DECIMAL(14, 2) AS total_payment_amount,
       string_agg(DISTINCT payment_method, ', ' ORDER BY payment_method) AS payment_method_summary,
       ['UNPAID', 'SINGLE_PAYMENT', 'MULTIPLE_PAYMENTS'][least(payment_count, 2) + 1]
           AS payment_category
FROM clean_bookings LEFT JOIN clean_payments USING (booking_id)
GROUP BY booking_id
