SELECT * FROM prep_title_crew
