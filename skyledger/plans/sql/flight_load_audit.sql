-- needs: typed_flights
-- Raw rows per delivery file and how many staged flights each supplied.
WITH won AS (
  SELECT source_file, count(*) AS survivor_rows FROM (
    SELECT source_file FROM typed_flights
    QUALIFY row_number() OVER (PARTITION BY carrier_code, carrier_flight_num, flight_dt, origin_code, dest_code
                               ORDER BY ingested_at DESC, source_file DESC) = 1
  ) GROUP BY source_file
)
SELECT r.source_file, r.ingested_at, r.raw_rows, CAST(coalesce(w.survivor_rows, 0) AS BIGINT) AS survivor_rows,
  r.raw_rows - coalesce(w.survivor_rows, 0) AS superseded_rows
FROM (SELECT source_file, max(ingested_at) AS ingested_at, count(*) AS raw_rows FROM flight_records GROUP BY 1) r
LEFT JOIN won w USING (source_file)
