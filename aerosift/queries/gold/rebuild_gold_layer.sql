SELECT 'dim_flights' AS table_name, count(*) AS row_count, count(DISTINCT flight_id) AS key_count,
       count(*) FILTER (duration_anomaly_flag = 1) AS flagged_count,
       NULL::DECIMAL(24, 2) AS payment_total
FROM dim_flights
UNION ALL
SELECT 'dim_passengers', count(*), count(DISTINCT passenger_id),
       count(*) FILTER (age_group = 'UNKNOWN'), NULL
FROM dim_passengers
UNION ALL
SELECT 'booking_payment_summary', count(*), count(DISTINCT booking_id),
       count(*) FILTER (payment_count > 1), coalesce(sum(total_payment_amount), 0)::DECIMAL(24, 2)
FROM booking_payment_summary
UNION ALL
SELECT 'fact_bookings', count(*), count(DISTINCT booking_id), count(*) FILTER (route IS NULL),
       coalesce(sum(total_payment_amount), 0)::DECIMAL(24, 2)
FROM fact_bookings
