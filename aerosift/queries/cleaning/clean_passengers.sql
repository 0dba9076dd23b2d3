SELECT passenger_id, first_name, last_name, trunc(years)::INTEGER AS age, gender,
       lower(email) AS email, phone, aadhaar_id, born_on AS date_of_birth, run_id, source_row_num
FROM passenger_verdicts
WHERE category IS NULL
