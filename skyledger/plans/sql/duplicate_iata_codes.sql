-- needs: dds_airport
-- IATA codes held by more than one id of the latest extract, and the id the dimension keeps.
SELECT g.iata_code, g.id_count, g.ids, a.source_id AS kept_id
FROM (
  SELECT upper(nullif(trim(iata_code), '')) AS iata_code, count(*) AS id_count, list_sort(list(id)) AS ids
  FROM airport_directory
  WHERE extract_date = (SELECT max(extract_date) FROM airport_directory)
    AND upper(nullif(trim(iata_code), '')) IS NOT NULL
  GROUP BY 1 HAVING count(*) > 1
) g LEFT JOIN dds_airport a ON a.airport_iata_code = g.iata_code
