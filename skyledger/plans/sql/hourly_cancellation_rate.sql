-- needs: fact
-- Cancellation rate by scheduled departure hour per origin.
SELECT origin_code AS airport_code, CAST(substr(sched_dep_tm, 1, 2) AS INTEGER) % 24 AS sched_hour,
  count(*) AS flight_count, count(*) FILTER (WHERE cancelled_flg = 1) AS cancel_count,
  count(*) FILTER (WHERE cancelled_flg = 1) / count(*) AS cancel_rate
FROM fact WHERE cancelled_flg IN (0, 1) AND sched_dep_tm IS NOT NULL
GROUP BY 1, 2
