SELECT entity_name, verdicts.row_id, verdicts.run_id, batch_id, source_row_num, record_identifier,
       category AS issue_category,
       CASE WHEN category = 'excluded_booking_record' THEN 'info'
            WHEN category IN ('invalid_critical_identifier', 'flight_id_collision',
                              'invalid_flight_time', 'booking_id_conflict', 'unlinked_payment')
                THEN 'review'
            ELSE 'error' END AS severity,
       MAP {
           'invalid_critical_identifier': 'the row has no flight id',
           'flight_id_collision': 'an earlier row has this flight id',
           'missing_airline': 'no airline, and no active prefix names one',
           'invalid_flight_time': 'the times give no duration from 0 to 720 minutes',
           'missing_airport': 'the route lacks an airport',
           'excluded_booking_record': 'the row is blank, or an exact copy of an earlier one',
           'invalid_booking_record': 'the row has no id or no readable date',
           'booking_id_conflict': 'another version of this booking was preferred',
           'invalid_or_duplicate_passenger_id':
               'the row has no passenger id, or an earlier row has it',
           'invalid_age': 'the age is no number from 0 to 120',
           'invalid_date_of_birth': 'the birth date cannot be read',
           'unlinked_payment': 'the payment names no booking',
           'duplicate_payment_id': 'an earlier payment has this id'
       }[category] AS reason,
       raw_payload AS original_payload,
       'source_file=' || source_file AS trace_details
FROM verdicts
JOIN record_hash_and_payload USING (entity_name, row_id)
JOIN raw_lines ON table_name = 'raw_' || entity_name AND raw_lines.row_id = verdicts.row_id
WHERE category IS NOT NULL
