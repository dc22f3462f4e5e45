-- needs: fact
-- Each cancellation reason's share of an origin's cancellations.
SELECT airport_code, reason, cancel_count, cancel_count / sum(cancel_count) OVER (PARTITION BY airport_code) AS share
FROM (
  SELECT origin_code AS airport_code,
    CASE cancellation_code WHEN 'A' THEN 'Airline/Carrier' WHEN 'B' THEN 'Weather'
      WHEN 'C' THEN 'National Air System' WHEN 'D' THEN 'Security' ELSE 'Other' END AS reason,
    count(*) AS cancel_count
  FROM fact WHERE cancelled_flg = 1 GROUP BY 1, 2
)
