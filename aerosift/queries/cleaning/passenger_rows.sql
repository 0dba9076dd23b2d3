SELECT row_id, run_id, source_row_num,
       texts[1] AS passenger_id, texts[2] AS first_name, texts[3] AS last_name, texts[4] AS age,
       texts[5] AS gender, texts[6] AS email, texts[7] AS phone, texts[8] AS aadhaar_id,
       texts[9] AS date_of_birth, numbers[4] AS years, times[9]::DATE AS born_on
FROM raw_passengers JOIN stripped_rows ON entity_name = 'passengers' AND row_id = raw_passenger_id
