SELECT * FROM prep_name_basics
