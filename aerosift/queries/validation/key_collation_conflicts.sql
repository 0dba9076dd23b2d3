WITH uses AS (
    SELECT 'flights' AS entity_name, flight_id AS id, true AS is_clean FROM clean_flights
    UNION ALL SELECT 'bookings', booking_id, true FROM clean_bookings
    UNION ALL SELECT 'passengers', passenger_id, true FROM clean_passengers
    UNION ALL SELECT 'payments', payment_id, true FROM clean_payments
    UNION ALL SELECT 'flights', flight_id, false FROM clean_bookings
    UNION ALL SELECT 'passengers', passenger_id, false FROM clean_bookings
    UNION ALL SELECT 'bookings', booking_id, false FROM clean_payments
), spelled AS (
    SELECT *, bool_or(is_clean) OVER (PARTITION BY entity_name, id) AS is_known
    FROM uses
    WHERE id IS NOT NULL
)
-- Dropping case and accents equals primary strength for Latin letters other than ligatures.
SELECT entity_name, min(id) FILTER (is_clean) AS group_id, count(DISTINCT id) AS spelling_count,
       count(*) FILTER (is_clean) AS clean_count,
       count(*) FILTER (NOT is_clean) AS reference_count,
       count(*) FILTER (NOT is_known) AS recovered_count
FROM spelled
GROUP BY entity_name, replace(lower(strip_accents(id)), 'ß', 'ss')
HAVING clean_count > 0 AND spelling_count > 1
