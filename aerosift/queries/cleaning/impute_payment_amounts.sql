WITH routes AS (
    SELECT flight_id, to_json([sent.source, sent.destination])::VARCHAR AS route
    FROM flight_rows
    QUALIFY row_id = max(row_id) OVER (PARTITION BY flight_id)
), placed AS (
    SELECT row_id, flight_id, route, replace(exact_number::VARCHAR, '.', '')::HUGEINT AS units
    FROM payment_rows
    LEFT JOIN clean_bookings USING (booking_id)
    LEFT JOIN routes USING (flight_id)
), levels AS (
    SELECT row_id, units,
           CASE WHEN flight_id IS NOT NULL AND count(units) OVER flight > 0
                    THEN {name: 'FLIGHT', total: sum(units) OVER flight, n: count(units) OVER flight}
                WHEN route IS NOT NULL AND count(units) OVER way > 0
                    THEN {name: 'ROUTE', total: sum(units) OVER way, n: count(units) OVER way}
                WHEN count(units) OVER () > 0
                    THEN {name: 'GLOBAL', total: sum(units) OVER (), n: count(units) OVER ()}
           END AS mean
    FROM placed
    WINDOW flight AS (PARTITION BY flight_id), way AS (PARTITION BY route)
)
-- A cent is 10^10 units.
SELECT row_id AS raw_payment_row_id,
       (sign(mean.total) * ((abs(mean.total) // mean.n + 5000000000) // 10000000000)::BIGINT
        * 0.01)::DECIMAL(12, 2) AS imputed_amount,
       'PAYMENT_AMOUNT_' || mean.name || '_MEAN' AS rule_identifier
FROM levels
WHERE units IS NULL
