WITH entities(entity) AS (
    VALUES ('flights'), ('bookings'), ('passengers'), ('payments')
), ids AS (
    SELECT 'flights' AS entity, flight_id AS id, count(*) AS size FROM clean_flights GROUP BY id
    UNION ALL SELECT 'bookings', booking_id, count(*) FROM clean_bookings GROUP BY booking_id
    UNION ALL SELECT 'passengers', passenger_id, count(*) FROM clean_passengers GROUP BY passenger_id
    UNION ALL SELECT 'payments', payment_id, count(*) FROM clean_payments GROUP BY payment_id
), measured AS (
    SELECT 'payments' AS section, *, NULL::VARCHAR AS if_found FROM payment_checks
    UNION ALL SELECT 'flights', *, NULL FROM flight_checks
    UNION ALL SELECT 'bookings', *, NULL FROM booking_checks
    UNION ALL SELECT 'passengers', *, NULL FROM passenger_checks
    UNION ALL
    SELECT 'keys', entity || '_missing', sum(size) FILTER (coalesce(trim(id), '') = ''), 'FAIL'
    FROM entities LEFT JOIN ids USING (entity) GROUP BY entity
    UNION ALL
    SELECT 'keys', entity || '_duplicates', count(*) FILTER (size > 1), 'FAIL'
    FROM entities LEFT JOIN ids USING (entity) GROUP BY entity
    UNION ALL
    SELECT 'raw_counts', 'raw_' || entity,
           count(*) FILTER (status = 'FAIL' AND run_status = 'succeeded'), 'FAIL'
    FROM entities LEFT JOIN expected_counts_gate ON table_name = 'raw_' || entity GROUP BY entity
    UNION ALL
    SELECT 'states', 'booking_conflicts', count(*), 'WARNING'
    FROM (SELECT booking_id FROM clean_bookings GROUP BY ALL HAVING count(DISTINCT [status]) > 1)
    UNION ALL SELECT 'quarantine', 'untraceable', sum(untraceable_count), NULL FROM quarantine_rollup
), checks AS (
    SELECT section, check_name, coalesce(check_value, 0)::BIGINT AS check_value,
           CASE WHEN check_value > 0 THEN if_found WHEN if_found IS NOT NULL THEN 'PASS' END
               AS severity
    FROM measured
)
SELECT * FROM checks
UNION ALL
SELECT 'overall', 'status', NULL,
       CASE WHEN bool_or(severity = 'FAIL') THEN 'FAIL'
            WHEN bool_or(check_name IN ('ambiguous_prefixes', 'untraceable') AND check_value > 0)
              OR bool_or(check_name = 'airport_reference_available' AND check_value = 0)
                THEN 'WARNING'
            ELSE 'PASS' END
FROM checks
