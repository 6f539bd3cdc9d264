SELECT person_id, person_name, profession, CAST(len(string_split(profession, ',')) AS INTEGER) AS professions
FROM dim_person WHERE len(string_split(profession, ',')) >= 2
