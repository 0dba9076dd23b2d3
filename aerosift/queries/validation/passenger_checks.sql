WITH counts AS (
    SELECT
        (SELECT count(*) FROM (
            SELECT passenger_id FROM clean_passengers GROUP BY ALL HAVING count(*) > 1))
            AS duplicate_passenger_id_groups,
        count(*) FILTER (coalesce(passenger_id, '') = '') AS missing_passenger_id,
        count(*) FILTER (age IS NULL OR age NOT BETWEEN 0 AND 120) AS invalid_age,
        count(*) FILTER (date_of_birth IS NULL OR date_of_birth > DATE '2026-01-15')
            AS invalid_date_of_birth,
        count(*) FILTER (upper(gender) NOT IN ('M', 'F')) AS invalid_gender_candidates,
        count(*) FILTER (NOT regexp_matches(email, '(?s)^[^@]*@.+\.')) AS invalid_email_candidates,
        count(*) FILTER (length(phone) < 7 OR regexp_matches(phone, '[^0-9+ ()-]'))
            AS invalid_phone_candidates,
        count(*) FILTER (NOT regexp_full_match(aadhaar_id, '[0-9]{12}'))
            AS invalid_national_id_candidates
    FROM clean_passengers
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE check_value)
