SELECT * FROM fact_title_crew
