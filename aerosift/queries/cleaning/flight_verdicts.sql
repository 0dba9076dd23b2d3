WITH names AS (
    SELECT upper(airline_prefix) AS prefix,
           min(nullif(regexp_replace(
               airline_name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '')) AS listed
    FROM airline_prefix_reference
    WHERE active
    GROUP BY ALL
)
SELECT *, coalesce(airline, listed) AS carrier, epoch_us(arrives) - epoch_us(departs) AS micros,
       CASE WHEN flight_id IS NULL THEN 'invalid_critical_identifier'
            WHEN row_id > min(row_id) OVER (PARTITION BY flight_id) THEN 'flight_id_collision'
            WHEN carrier IS NULL THEN 'missing_airline'
            WHEN micros IS NULL OR micros NOT BETWEEN 0 AND 43200000000 THEN 'invalid_flight_time'
            WHEN source IS NULL OR destination IS NULL THEN 'missing_airport' END AS category
FROM flight_rows LEFT JOIN names ON prefix = upper(flight_id[:2])
