SELECT *,
       CASE WHEN passenger_id IS NULL OR row_id > min(row_id) OVER (PARTITION BY passenger_id)
                THEN 'invalid_or_duplicate_passenger_id'
            WHEN years IS NULL OR years NOT BETWEEN 0 AND 120 THEN 'invalid_age'
            WHEN date_of_birth IS NOT NULL AND born_on IS NULL THEN 'invalid_date_of_birth'
       END AS category
FROM passenger_rows
