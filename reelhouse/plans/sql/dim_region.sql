SELECT * FROM dim_region
