-- The profiling job's issue table without its examples, which may be any offending values.
WITH found AS (
    SELECT 'raw_flights' AS table_name, * FROM profile_flight_issues
    UNION ALL SELECT 'raw_bookings', * FROM profile_booking_key_issues
    UNION ALL SELECT 'raw_bookings', * FROM profile_booking_value_issues
    UNION ALL SELECT 'raw_passengers', * FROM profile_passenger_issues
    UNION ALL SELECT 'raw_payments', * FROM profile_payment_issues
    UNION ALL
    SELECT table_name, 'blank_' || column_name, blank_count, 'PROFILE_ONLY' FROM column_profile
)
SELECT table_name, issue, issue_count,
       (((20000 * issue_count + size) // (2 * size)) * 0.01)::DECIMAL(12, 2) AS percentage, handling
FROM found JOIN (SELECT table_name, count(*) AS size FROM raw_lines GROUP BY ALL) USING (table_name)
WHERE issue_count > 0
