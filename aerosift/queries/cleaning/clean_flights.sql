SELECT flight_id, carrier AS airline, upper(source) AS source, upper(destination) AS destination,
       departs AS departure_time, arrives AS arrival_time,
       (((micros + 300000) // 600000) * 0.01)::DECIMAL(8, 2) AS duration_minutes,
       run_id, source_row_num
FROM flight_verdicts
WHERE category IS NULL
