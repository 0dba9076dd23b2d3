WITH tried AS (
    SELECT column_name, row_id, stripped,
           CASE WHEN regexp_full_match(stripped, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(stripped AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(
                    stripped,
                    '(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4})'
                    || '([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?')
                THEN try_strptime(stripped[:10], ['%m/%d/%Y', '%Y-%m-%d', '%Y/%m/%d'])::DATE
                     + coalesce(try_cast(stripped[12:] AS TIME), TIME '00:00') END AS moment
    FROM raw_cells
    WHERE column_name IN ('departure_time', 'arrival_time', 'duration', 'booking_date', 'age',
                          'date_of_birth', 'amount')
)
SELECT column_name, row_id, stripped,
       CASE WHEN abs(number) < 1e9 THEN number END AS number_value,
       CASE WHEN year(moment) BETWEEN 1678 AND 2261 THEN moment END AS time_value
FROM tried
