-- Raw flight rows as delivered.
SELECT * FROM flight_records
