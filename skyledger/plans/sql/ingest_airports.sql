-- Raw airport directory rows as delivered.
SELECT * FROM airport_directory
