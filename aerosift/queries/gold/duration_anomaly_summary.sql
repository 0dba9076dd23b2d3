SELECT count(*) AS total_flights, count(duration_minutes) AS valid_duration_count,
       avg(duration_minutes) AS mean_duration, stddev_pop(duration_minutes) AS standard_deviation,
       mean_duration - 2 * standard_deviation AS lower_threshold,
       mean_duration + 2 * standard_deviation AS upper_threshold,
       count(duration_anomaly_reason) AS anomaly_count,
       100 * anomaly_count / greatest(total_flights, 1) AS anomaly_percentage
FROM dim_flights
