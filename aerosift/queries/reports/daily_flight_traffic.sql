WITH days AS (
    SELECT unnest(generate_series(make_date(year(min(departure_time)), 1, 1),
                                  make_date(year(max(arrival_time)), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS calendar_date
    FROM dim_flights
)
SELECT calendar_date, count(flight_id) AS departures,
       (SELECT count(*) FROM dim_flights landing WHERE landing.arrival_time::DATE = calendar_date)
           AS arrivals,
       count(*) FILTER (arrival_time::DATE > calendar_date) AS overnight_departures,
       avg(duration_minutes) AS average_duration
FROM days LEFT JOIN dim_flights ON flight_date = calendar_date
GROUP BY calendar_date
