SELECT * FROM bridge_title_genre
