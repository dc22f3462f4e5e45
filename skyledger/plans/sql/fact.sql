-- needs: stg_flights
-- The flight fact without its hashed surrogate key (whose values are open).
SELECT * EXCLUDE (dep_minute, arr_minute) FROM stg_flights
