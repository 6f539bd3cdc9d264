SELECT * FROM title_writer_silver
