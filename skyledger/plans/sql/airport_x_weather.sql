-- needs: dds_weather, dds_airport
-- Weather history rows with their airport's attributes.
SELECT w.*, a.airport_iata_code, a.airport_nm, a.city_nm, a.region_nm, a.country_iso_code, a.latitude, a.longitude, a.elevation_ft
FROM dds_weather w JOIN dds_airport a USING (airport_rk)
