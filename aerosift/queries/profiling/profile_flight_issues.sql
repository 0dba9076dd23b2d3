WITH counts AS (
    SELECT
        (SELECT count(flight_id) FROM (
            SELECT flight_id FROM flight_rows GROUP BY ALL HAVING count(*) > 1)) AS duplicate_ids,
        count(DISTINCT flight_id) FILTER (NOT regexp_full_match(flight_id, '[A-Za-z0-9]+'))
            AS malformed_ids,
        (SELECT count(prefix) FROM (
            SELECT flight_id[:2] AS prefix FROM flight_rows
            GROUP BY ALL HAVING count(DISTINCT sent.airline) > 1)) AS ambiguous_prefixes,
        count(departure_time) - count(departs) AS unparseable_departure,
        count(arrival_time) - count(arrives) AS unparseable_arrival,
        count(*) FILTER (arrives < departs) AS arrival_before_departure,
        count(*) FILTER (source = destination) AS same_airports,
        count(*) FILTER (duration LIKE '=%') AS formula_duration,
        count(*) FILTER (duration NOT LIKE '=%' AND minutes IS NULL) AS non_numeric_duration,
        count(*) FILTER (minutes > 720) AS long_duration,
        count(*) FILTER (minutes <= 0) AS non_positive_duration
    FROM flight_rows
)
SELECT *, CASE WHEN issue IN ('duplicate_ids', 'ambiguous_prefixes') THEN 'NEEDS_MANUAL_REVIEW'
               WHEN issue = 'formula_duration' THEN 'NEEDS_CLEANING'
               ELSE 'NEEDS_VALIDATION' END AS handling
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME issue VALUE issue_count)
