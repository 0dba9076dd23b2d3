WITH judged AS (
    SELECT 'replica_flights' AS table_name, clean_flight_id AS replica_id,
           flight_id AS record_identifier,
           CASE WHEN flight_id IN (SELECT flight_id FROM clean_flights) THEN NULL
                WHEN flight_id IN (SELECT flight_id FROM flight_rows) THEN 'REJECTED_AT_SOURCE'
                ELSE 'UNKNOWN_AT_SOURCE' END AS cause
    FROM replica_flights
    UNION ALL
    SELECT 'replica_quarantine', quarantine_id, record_identifier,
           CASE WHEN event NOT IN (SELECT event FROM source_events) THEN 'UNKNOWN_AT_SOURCE'
                WHEN quarantine_id < max(quarantine_id) OVER (PARTITION BY event) THEN 'SHADOWED' END
    FROM replica_events
)
SELECT * FROM judged WHERE cause IS NOT NULL
