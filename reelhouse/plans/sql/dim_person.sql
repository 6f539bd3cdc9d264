SELECT * FROM dim_person
