SELECT passenger_id, age,
       CASE WHEN age >= 56 THEN '56_PLUS' WHEN age >= 36 THEN '36_55' WHEN age >= 18 THEN '18_35'
            WHEN age < 18 THEN 'UNDER_18' ELSE 'UNKNOWN' END AS age_group,
       gender, date_of_birth
FROM clean_passengers
