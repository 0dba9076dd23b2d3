WITH pairs AS (
    SELECT 'prefix_airline' AS dependency, flight_id[:2] AS key_value,
           NULL::VARCHAR AS key_detail, airline AS determined
    FROM flight_rows
    UNION ALL SELECT 'passport_passenger', passport_number, NULL, passenger_id FROM booking_rows
    UNION ALL SELECT 'booking_status', booking_id, NULL, status FROM booking_rows
    UNION ALL
    SELECT 'seat_passenger', flight_id, seat_number, passenger_id FROM booking_rows
    WHERE seat_number IS NOT NULL
)
SELECT dependency, key_value, key_detail, count(DISTINCT determined) AS value_count,
       count(*) AS row_count, min(determined) AS least_value, max(determined) AS greatest_value
FROM pairs
WHERE key_value IS NOT NULL AND determined IS NOT NULL
GROUP BY ALL
HAVING value_count > 1
