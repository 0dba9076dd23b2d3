WITH counts AS (
    SELECT
        (SELECT count(*) FROM (
            SELECT booking_id FROM clean_bookings GROUP BY ALL HAVING count(*) > 1))
            AS duplicate_booking_id_groups,
        count(*) FILTER (coalesce(booking_id, '') = '') AS missing_booking_id,
        count(*) FILTER (booking_date IS NULL) AS invalid_booking_dates,
        count(*) FILTER (upper(coalesce(status, '')) NOT IN ('CONFIRMED', 'CANCELLED', 'PENDING'))
            AS unexpected_status_values,
        (SELECT count(passport_number) FROM (
            SELECT passport_number FROM clean_bookings
            GROUP BY ALL HAVING count(DISTINCT passenger_id) > 1)) AS passport_conflicts,
        (SELECT count(flight_id || seat_number) FROM (
            SELECT flight_id, seat_number FROM clean_bookings
            GROUP BY ALL HAVING count(DISTINCT passenger_id) > 1)) AS seat_conflicts,
        count(*) FILTER (length(emergency_contact_phone) < 7
                         OR regexp_matches(emergency_contact_phone, '[^0-9+ ()-]'))
            AS emergency_contact_format_candidates
    FROM clean_bookings
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE check_value)
