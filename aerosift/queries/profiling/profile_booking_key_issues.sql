WITH counts AS (
    SELECT
        count(*) AS duplicate_ids,
        count(conflicting_columns) AS conflicting_ids,
        (SELECT count(DISTINCT booking_id) FROM booking_rows
         WHERE NOT regexp_full_match(booking_id, '[A-Za-z][A-Za-z0-9]*')) AS malformed_ids,
        (SELECT count(*) FROM exact_duplicate_bookings) AS exact_duplicate_rows,
        (SELECT count(flight_id) FROM booking_rows ANTI JOIN flight_rows USING (flight_id))
            AS orphan_flights,
        (SELECT count(passenger_id) FROM booking_rows ANTI JOIN passenger_rows USING (passenger_id))
            AS orphan_passengers,
        (SELECT count(passport_number) FROM (
            SELECT passport_number FROM booking_rows
            GROUP BY ALL HAVING count(DISTINCT sent.passenger_id) > 1)) AS shared_passports,
        (SELECT count(flight_id || seat_number) FROM (
            SELECT flight_id, seat_number FROM booking_rows
            GROUP BY ALL HAVING count(DISTINCT sent.passenger_id) > 1)) AS seat_conflicts
    FROM duplicate_key_conflicts
    WHERE entity_name = 'bookings'
)
SELECT *, CASE WHEN issue IN ('conflicting_ids', 'shared_passports', 'seat_conflicts')
                   THEN 'NEEDS_MANUAL_REVIEW'
               WHEN issue = 'exact_duplicate_rows' THEN 'NEEDS_CLEANING'
               ELSE 'NEEDS_VALIDATION' END AS handling
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME issue VALUE issue_count)
