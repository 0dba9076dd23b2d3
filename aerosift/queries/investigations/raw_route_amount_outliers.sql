WITH combinations AS (
    SELECT payment.row_id AS raw_payment_row_id, number AS amount,
           coalesce(flight.sent.source, '<unknown>') || '->'
           || coalesce(flight.sent.destination, '<unknown>') AS route
    FROM payment_rows payment
    LEFT JOIN booking_rows USING (booking_id)
    LEFT JOIN flight_rows flight USING (flight_id)
    WHERE number IS NOT NULL
), routes AS (
    SELECT route, avg(amount) AS route_mean, stddev_samp(amount) AS route_stddev
    FROM combinations
    GROUP BY ALL
)
SELECT raw_payment_row_id, route, amount, count(*) AS copies, route_mean, route_stddev
FROM combinations JOIN routes USING (route)
WHERE amount > route_mean + 3 * route_stddev + 1e-7
GROUP BY ALL
