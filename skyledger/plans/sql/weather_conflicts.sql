-- needs: typed_weather
-- Station reports delivered with two or more different value tuples.
WITH ok AS (SELECT * FROM typed_weather WHERE reject_reason IS NULL),
kept AS (
  SELECT airport_icao_code, local_time, source_file AS kept_source_file FROM ok
  QUALIFY row_number() OVER (PARTITION BY airport_icao_code, local_time ORDER BY ingested_at DESC, source_file DESC) = 1
)
SELECT g.airport_icao_code, g.local_time, g.version_count, g.row_count, k.kept_source_file
FROM (
  SELECT airport_icao_code, local_time, count(DISTINCT (t, p, ff, ww, c, vv)) AS version_count, count(*) AS row_count
  FROM ok GROUP BY 1, 2
) g JOIN kept k USING (airport_icao_code, local_time)
WHERE g.version_count >= 2
