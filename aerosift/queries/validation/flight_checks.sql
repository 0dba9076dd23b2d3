WITH counts AS (
    SELECT
        count(*) FILTER (coalesce(flight_id, '') = '') AS missing_flight_id,
        count(*) FILTER (coalesce(airline, '') = '') AS missing_airline,
        count(*) FILTER (coalesce(source, '') = '' OR coalesce(destination, '') = '')
            AS missing_source_or_destination,
        count(*) FILTER (departure_time IS NULL OR arrival_time IS NULL) AS invalid_timestamps,
        count(*) FILTER (arrival_time < departure_time) AS arrival_before_departure,
        count(*) FILTER (duration_minutes > 720) AS duration_over_12_hours,
        count(*) FILTER (source = destination) AS same_source_destination,
        (SELECT count(*) FROM (SELECT flight_id FROM clean_flights GROUP BY ALL HAVING count(*) > 1))
            AS duplicate_flight_id_groups,
        (SELECT count(*) FROM (
            SELECT flight_id[:2] FROM raw_flights WHERE trim(flight_id, ' ') <> ''
            GROUP BY ALL HAVING count(DISTINCT nullif(trim(airline, ' '), '')) > 1))
            AS ambiguous_prefixes,
        (SELECT least(count(*), 1) FROM airport_reference WHERE active)
            AS airport_reference_available
    FROM clean_flights
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE check_value)
