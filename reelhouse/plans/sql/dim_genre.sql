SELECT * FROM dim_genre
