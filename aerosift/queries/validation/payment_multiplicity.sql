SELECT summary.payment_count AS payments_per_booking, count(*) AS booking_count,
       sum(summary.payment_count)::BIGINT AS payment_count
FROM booking_payment_summary summary
GROUP BY 1
