SELECT flight_id, min(row_id) AS raw_flight_id, count(*) - 1 AS collision_count,
       arg_min(coalesce(category, 'clean'), row_id) AS outcome,
       clean_flights.airline, duration_minutes
FROM flight_verdicts LEFT JOIN clean_flights USING (flight_id)
WHERE flight_id IS NOT NULL
GROUP BY ALL
