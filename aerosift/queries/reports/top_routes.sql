WITH counts AS (
    SELECT 'bookings' AS ranked_by, route, count(*) AS route_count
    FROM fact_bookings WHERE route IS NOT NULL GROUP BY route
    UNION ALL SELECT 'flights', route, count(*) FROM dim_flights GROUP BY route
)
SELECT ranked_by,
       (row_number() OVER (PARTITION BY ranked_by ORDER BY route_count DESC, route))::INTEGER
           AS place,
       route, route_count, route_count / sum(route_count) OVER (PARTITION BY ranked_by) AS share
FROM counts
QUALIFY place <= 10
