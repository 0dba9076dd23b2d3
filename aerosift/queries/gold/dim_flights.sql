-- The comparison is squared and multiplied by n^2, so that it is exact in integers.
WITH measured AS (
    SELECT *, (duration_minutes * 100)::HUGEINT AS x FROM clean_flights
), summed AS (
    SELECT *, count(*) OVER () AS n, sum(x) OVER () AS total, sum(x * x) OVER () AS squares
    FROM measured
)
SELECT flight_id, airline, source, destination, departure_time, arrival_time, duration_minutes,
       ((n * x - total) * (n * x - total) > 4 * (n * squares - total * total))::INTEGER
           AS duration_anomaly_flag,
       CASE WHEN duration_anomaly_flag = 1 THEN 'DURATION_OUTLIER' END AS duration_anomaly_reason,
       departure_time::DATE AS flight_date, source || '->' || destination AS route
FROM summed
