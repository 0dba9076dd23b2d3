WITH counts AS (
    SELECT
        count(booking_date) - count(booked_on) AS unparseable_dates,
        count(*) FILTER (booked_on > DATE '2026-01-15') AS future_dates,
        count(*) FILTER (passport_number <> upper(passport_number)) AS lowercase_passports,
        count(*) FILTER (NOT regexp_full_match(emergency_contact_name, '[A-Za-z][A-Za-z .''-]*'))
            AS contact_name_format,
        count(*) FILTER (NOT regexp_full_match(emergency_contact_phone, '\+?[0-9][0-9 ()-]{6,}'))
            AS contact_phone_format
    FROM booking_rows
)
SELECT *, if(issue = 'lowercase_passports', 'NEEDS_CLEANING', 'NEEDS_VALIDATION') AS handling
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME issue VALUE issue_count)
