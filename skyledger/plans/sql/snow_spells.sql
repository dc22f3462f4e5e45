-- needs: fact, dds_airport, dds_weather
-- Unbroken runs of snow reports per airport, with the flights scheduled during them.
WITH reports AS (
  SELECT airport_iata_code AS airport_code, w.*, CASE WHEN upper(ww) LIKE '%SN%' THEN 1 ELSE 0 END AS snow
  FROM dds_weather w JOIN dds_airport USING (airport_rk)
), numbered AS (
  SELECT *, sum(1 - snow) OVER (PARTITION BY airport_code ORDER BY local_time) AS dry_before FROM reports
), spells AS (
  SELECT airport_code, min(local_time) AS spell_start,
    CASE WHEN bool_or(valid_to IS NULL) THEN NULL ELSE max(valid_to) END AS spell_end,
    count(*) AS report_count, min(t) AS t_min, min(vv) AS min_visibility
  FROM numbered WHERE snow = 1 GROUP BY airport_code, dry_before
), flights AS (
  SELECT origin_code, cancelled_flg,
    flight_dt + to_minutes(CAST(substr(sched_dep_tm, 1, 2) AS INTEGER) * 60 + CAST(substr(sched_dep_tm, 3, 2) AS INTEGER)) AS departs
  FROM fact WHERE cancelled_flg IN (0, 1)
)
SELECT s.*, count(f.departs) AS flight_count, CAST(coalesce(sum(f.cancelled_flg), 0) AS BIGINT) AS cancel_count, avg(f.cancelled_flg) AS cancel_rate
FROM spells s LEFT JOIN flights f
  ON f.origin_code = s.airport_code AND f.departs >= s.spell_start AND (s.spell_end IS NULL OR f.departs < s.spell_end)
GROUP BY ALL
