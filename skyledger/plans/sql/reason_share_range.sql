-- needs: fact
-- Lowest and highest share of each reason across airports with cancellations (absent reason = 0).
WITH per AS (
  SELECT origin_code, count(*) AS total,
    count(*) FILTER (WHERE cancellation_code = 'A') AS a,
    count(*) FILTER (WHERE cancellation_code = 'B') AS b,
    count(*) FILTER (WHERE cancellation_code = 'C') AS c,
    count(*) FILTER (WHERE cancellation_code = 'D') AS d,
    count(*) FILTER (WHERE cancellation_code IS NULL OR cancellation_code NOT IN ('A', 'B', 'C', 'D')) AS o
  FROM fact WHERE cancelled_flg = 1 GROUP BY origin_code
)
SELECT 'Airline/Carrier' AS reason, min(a / total) AS min_share, max(a / total) AS max_share, count(*) AS airport_count FROM per
UNION ALL SELECT 'Weather', min(b / total), max(b / total), count(*) FROM per
UNION ALL SELECT 'National Air System', min(c / total), max(c / total), count(*) FROM per
UNION ALL SELECT 'Security', min(d / total), max(d / total), count(*) FROM per
UNION ALL SELECT 'Other', min(o / total), max(o / total), count(*) FROM per
