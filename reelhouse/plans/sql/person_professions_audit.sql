SELECT DISTINCT person_id, trim(primary_name, ' ') AS person_name, lower(trim(profession, ' ')) AS primary_profession
FROM name_profession_silver
