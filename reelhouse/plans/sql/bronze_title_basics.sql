SELECT * FROM prep_title_basics
