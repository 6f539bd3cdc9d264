SELECT * FROM bridge_title_region_language
