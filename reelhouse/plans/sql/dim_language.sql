SELECT * FROM dim_language
