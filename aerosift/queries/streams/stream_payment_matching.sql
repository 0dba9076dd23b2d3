WITH booked AS (
    SELECT booking_id, count(*) AS size FROM booking_rows WHERE booking_id IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT * FROM payment_verdicts WHERE category IS NULL
)
SELECT booking_id, coalesce(size, 0) AS booking_rows, count(row_id) AS payment_count,
       count(row_id) - count(number) AS unreadable_amounts,
       coalesce(sum(round(exact_number, 2)), 0)::DECIMAL(24, 2) AS received_total,
       if(size IS NULL, 'ORPHAN',
          ['UNPAID', 'SINGLE_PAYMENT', 'MULTIPLE_PAYMENTS'][least(payment_count, 2) + 1])
           AS payment_state
FROM booked FULL JOIN counted USING (booking_id)
GROUP BY booking_id, size
