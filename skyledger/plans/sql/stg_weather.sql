-- needs: typed_weather
-- Staged weather: accepted rows, one per station and local time, latest delivery wins;
-- rows still tied are compared on their values, larger (non-NULL) first.
SELECT airport_icao_code, local_time, t, p, ff, ww, c, vv
FROM typed_weather
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY airport_icao_code, local_time ORDER BY ingested_at DESC, source_file DESC,
  t DESC NULLS LAST, p DESC NULLS LAST, ff DESC NULLS LAST, ww DESC NULLS LAST, c DESC NULLS LAST, vv DESC NULLS LAST) = 1
