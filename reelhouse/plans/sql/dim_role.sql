SELECT * FROM dim_role
