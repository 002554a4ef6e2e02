SELECT * FROM screened_rows WHERE file_name IS NULL
