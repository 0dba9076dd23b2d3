WITH behind AS (
    SELECT booking_id, 'bookings' AS entity_name, row_id, sent.batch_id, sent.source_file,
           sent.source_row_num
    FROM fact_bookings JOIN booking_rows USING (booking_id)
    UNION ALL
    SELECT booking_id, 'payments', row_id, sent.batch_id, sent.source_file, sent.source_row_num
    FROM fact_bookings JOIN payment_rows USING (booking_id)
    UNION ALL
    SELECT booking_id, 'flights', row_id, sent.batch_id, sent.source_file, sent.source_row_num
    FROM fact_bookings JOIN flight_rows USING (flight_id)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY flight_id)
    UNION ALL
    SELECT booking_id, 'passengers', row_id, sent.batch_id, sent.source_file, sent.source_row_num
    FROM fact_bookings JOIN passenger_rows USING (passenger_id)
    JOIN raw_passengers sent ON row_id = raw_passenger_id
    QUALIFY row_id = min(row_id) OVER (PARTITION BY passenger_rows.passenger_id)
), applied AS (
    SELECT entity_name, row_id,
           string_agg(rule_identifier, ', ' ORDER BY rule_identifier) AS applied_rules
    FROM audit_corrections
    GROUP BY ALL
)
SELECT booking_id, entity_name, row_id, run_id, batch_id, source_file, source_row_num,
       coalesce(category, 'CLEAN') AS outcome, applied_rules
FROM behind JOIN verdicts USING (entity_name, row_id) LEFT JOIN applied USING (entity_name, row_id)
