WITH codes AS (
    SELECT CASE WHEN column_name IN ('source', 'destination') THEN 'airport'
                WHEN column_name = 'flight_id' AND entity_name = 'flights' THEN 'prefix'
                WHEN column_name IN ('status', 'gender', 'payment_method') THEN column_name
           END AS value_domain,
           if(value_domain = 'prefix', stripped[:2], stripped) AS observed_value
    FROM raw_cells
), counted AS (
    SELECT *, count(*) AS cell_count FROM codes
    WHERE value_domain IS NOT NULL AND observed_value IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE value_domain
    WHEN 'status' THEN upper(observed_value) IN ('CONFIRMED', 'CANCELLED', 'PENDING')
    WHEN 'gender' THEN upper(observed_value) IN ('M', 'F')
    WHEN 'payment_method' THEN observed_value IN (SELECT method FROM active_methods)
    WHEN 'airport' THEN upper(observed_value) IN (
        SELECT upper(iata_code) FROM airport_reference WHERE active)
    ELSE upper(observed_value) IN (
        SELECT upper(airline_prefix) FROM airline_prefix_reference WHERE active)
    END AS is_known
FROM counted
