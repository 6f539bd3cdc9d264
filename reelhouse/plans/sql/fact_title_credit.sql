SELECT * FROM fact_title_credit
