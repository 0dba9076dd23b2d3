WITH counts AS (
    SELECT
        count(age) - count(*) FILTER (years BETWEEN 0 AND 120) AS invalid_age,
        count(date_of_birth) - count(born_on) AS unparseable_birth_date,
        count(*) FILTER (born_on > DATE '2026-01-15') AS future_birth_date,
        count(*) FILTER (NOT regexp_full_match(email, '[^@]+@[^@]+\.[^@]+')
                         OR regexp_matches(email, '[\t-\r\x{85}\pZ]')) AS email_format,
        count(*) FILTER (NOT regexp_full_match(phone, '\+?[0-9][0-9 ()-]{6,}')) AS phone_format,
        count(*) FILTER (NOT regexp_full_match(aadhaar_id, '[0-9]{12}')) AS national_id_format,
        count(*) FILTER (NOT regexp_full_match(first_name, '[A-Za-z][A-Za-z .''-]*'))
            AS first_name_format,
        count(*) FILTER (NOT regexp_full_match(last_name, '[A-Za-z][A-Za-z .''-]*'))
            AS last_name_format
    FROM passenger_rows
)
SELECT *, 'NEEDS_VALIDATION' AS handling
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME issue VALUE issue_count)
