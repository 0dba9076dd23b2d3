WITH sent AS (
    SELECT clean_flights.*, row_id
    FROM clean_flights JOIN flight_verdicts USING (flight_id)
    WHERE category IS NULL
), shift AS (
    SELECT greatest(0, (SELECT max(clean_flight_id) FROM replica_flights) + 1 - min(row_id))
    FROM sent
)
SELECT flight_id, coalesce(clean_flight_id, row_id + (SELECT * FROM shift)) AS clean_flight_id,
       held.clean_flight_id AS retained_id,
       if(retained_id IS NULL, 'INSERTED', 'UPDATED') AS outcome,
       sent.* EXCLUDE (flight_id, row_id)
FROM sent LEFT JOIN replica_flights held USING (flight_id)
UNION ALL
SELECT flight_id, clean_flight_id, clean_flight_id, 'KEPT', airline, source, destination,
       departure_time, arrival_time, duration_minutes, run_id, source_row_num
FROM replica_flights ANTI JOIN sent USING (flight_id)
