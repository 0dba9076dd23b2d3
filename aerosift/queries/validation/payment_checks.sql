WITH paid AS (
    SELECT booking_id, count(*) AS payments FROM clean_payments GROUP BY ALL
), counts AS (
    SELECT
        count(*) AS total_payments,
        (SELECT count(*) FROM clean_bookings ANTI JOIN paid USING (booking_id))
            AS bookings_with_zero_payments,
        (SELECT count(*) FROM clean_bookings JOIN paid USING (booking_id) WHERE payments = 1)
            AS bookings_with_one_payment,
        (SELECT count(*) FROM paid WHERE payments > 1) AS bookings_with_multiple_payments,
        (SELECT coalesce(sum(payments), 0)::BIGINT FROM paid WHERE payments > 1)
            AS payments_of_multiple_payment_bookings,
        (SELECT count(*) FROM clean_payments ANTI JOIN clean_bookings USING (booking_id))
            AS orphan_payments,
        count(*) FILTER (coalesce(booking_id, '') = '') AS missing_booking_id,
        count(*) FILTER (amount IS NULL) AS null_amounts,
        count(*) FILTER (amount = 0) AS zero_amounts,
        count(*) FILTER (amount < 0) AS negative_amounts,
        (SELECT count(*) FROM route_payment_outliers) AS statistical_anomalies
    FROM clean_payments
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE check_value)
