SELECT * FROM name_profession_silver
