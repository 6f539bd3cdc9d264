SELECT * FROM person_knownfor_title_silver
