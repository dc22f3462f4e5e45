-- Airport dimension: latest extract, one row per IATA code (not closed first, then lowest id),
-- keyed by the order in which ids first appear in the extract history, then by id.
WITH keys AS (
  SELECT id AS source_id, row_number() OVER (ORDER BY min(extract_date), id) AS airport_rk
  FROM airport_directory GROUP BY id
), cleaned AS (
  SELECT id AS source_id,
    upper(nullif(trim(iata_code), '')) AS airport_iata_code,
    nullif(trim(name), '') AS airport_nm,
    nullif(trim(municipality), '') AS city_nm,
    nullif(trim(iso_region), '') AS region_nm,
    upper(nullif(trim(iso_country), '')) AS country_iso_code,
    upper(nullif(trim(icao_code), '')) AS airport_icao_code,
    latitude_deg AS latitude, longitude_deg AS longitude, elevation_ft,
    trim(airport_type) = 'closed' AS is_closed
  FROM airport_directory
  WHERE extract_date = (SELECT max(extract_date) FROM airport_directory)
)
SELECT CAST(k.airport_rk AS BIGINT) AS airport_rk, c.airport_iata_code, c.airport_nm, c.city_nm, c.region_nm,
  c.country_iso_code, c.airport_icao_code, c.latitude, c.longitude, c.source_id, c.elevation_ft
FROM cleaned c JOIN keys k USING (source_id)
WHERE c.airport_iata_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.airport_iata_code ORDER BY c.is_closed, c.source_id) = 1
