-- Raw weather rows as delivered.
SELECT * FROM weather_observations
