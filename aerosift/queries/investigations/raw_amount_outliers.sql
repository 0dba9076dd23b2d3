SELECT row_id AS raw_payment_row_id, booking_id, number AS amount,
       avg(number) OVER () AS overall_mean, stddev_samp(number) OVER () AS overall_stddev
FROM payment_rows
QUALIFY number > overall_mean + 3 * overall_stddev + 1e-7
