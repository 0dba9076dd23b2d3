SELECT 'average_duration' AS visual, NULL::VARCHAR AS label, avg(duration_minutes) AS measure_value
FROM dim_flights
UNION ALL SELECT 'total_flights', NULL, count(*) FROM dim_flights
UNION ALL SELECT 'validated_flights', NULL, count(*) FROM dim_flights
UNION ALL SELECT 'duration_anomalies', NULL, count(duration_anomaly_reason) FROM dim_flights
UNION ALL SELECT 'flights_by_airline', airline, count(*) FROM dim_flights GROUP BY 2
UNION ALL SELECT 'flights_by_route', route, count(*) FROM dim_flights GROUP BY 2
UNION ALL SELECT 'flights_by_source', source, count(*) FROM dim_flights GROUP BY 2
UNION ALL SELECT 'flights_by_destination', destination, count(*) FROM dim_flights GROUP BY 2
UNION ALL
SELECT 'average_duration_by_airline', airline, avg(duration_minutes) FROM dim_flights GROUP BY 2
