SELECT * FROM dim_title
