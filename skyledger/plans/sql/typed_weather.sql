-- Raw weather rows typed, with the reason staging rejects a row (NULL when kept).
SELECT *,
  CASE WHEN airport_icao_code IS NULL THEN 'no_station'
       WHEN local_time IS NULL THEN 'bad_time'
       WHEN t IS NULL AND p IS NULL AND ff IS NULL AND ww IS NULL AND c IS NULL AND vv IS NULL THEN 'no_values'
  END AS reject_reason
FROM (
  SELECT
    coalesce(upper(nullif(trim(station), '')), nullif(upper(trim(regexp_extract(source_file, 'metar/([^/]*)/', 1))), '')) AS airport_icao_code,
    CASE WHEN regexp_matches(trim(local_time), '^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}$') THEN CAST(try_strptime(trim(local_time), '%d.%m.%Y %H:%M') AS TIMESTAMP)
         WHEN regexp_matches(trim(local_time), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$') THEN CAST(try_strptime(trim(local_time), '%Y-%m-%d %H:%M') AS TIMESTAMP)
    END AS local_time,
    CASE WHEN regexp_matches(regexp_replace(trim(t), '\+$', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(regexp_replace(trim(t), '\+$', '') AS DOUBLE) END AS t,
    CASE WHEN regexp_matches(regexp_replace(trim(p), '\+$', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(regexp_replace(trim(p), '\+$', '') AS DOUBLE) END AS p,
    CASE WHEN regexp_matches(regexp_replace(trim(ff), '\+$', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(regexp_replace(trim(ff), '\+$', '') AS DOUBLE) END AS ff,
    nullif(trim(ww), '') AS ww,
    nullif(trim(c), '') AS c,
    CASE WHEN regexp_matches(regexp_replace(trim(vv), '\+$', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(regexp_replace(trim(vv), '\+$', '') AS DOUBLE) END AS vv,
    ingested_at, source_file, station AS raw_station, local_time AS raw_local_time
  FROM weather_observations
)
