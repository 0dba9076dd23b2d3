WITH counts AS (
    SELECT
        (SELECT count(booking_id) FROM payment_rows ANTI JOIN booking_rows USING (booking_id))
            AS orphan_bookings,
        count(amount) - count(number) AS non_numeric_amounts,
        count(*) FILTER (number < 0) AS negative_amounts,
        count(*) FILTER (number = 0) AS zero_amounts,
        count(*) FILTER (
            number > (SELECT avg(number) + 3 * stddev_samp(number) + 1e-7 FROM payment_rows))
            AS global_outliers,
        (SELECT coalesce(sum(copies), 0)::BIGINT FROM raw_route_amount_outliers) AS route_outliers,
        (SELECT count(*) FROM (
            SELECT coalesce(payment_method, '') FROM payment_rows
            WHERE sent.payment_method IS NOT NULL
            EXCEPT SELECT method FROM active_methods)) AS unknown_methods
    FROM payment_rows
)
SELECT *, CASE WHEN issue IN ('orphan_bookings', 'unknown_methods') THEN 'NEEDS_VALIDATION'
               WHEN issue = 'non_numeric_amounts' THEN 'NEEDS_CLEANING'
               ELSE 'NEEDS_MANUAL_REVIEW' END AS handling
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME issue VALUE issue_count)
