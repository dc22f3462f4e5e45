-- needs: fact
-- Cancellations per carrier and origin with carrier-caused and weather shares.
SELECT carrier_code, origin_code AS airport_code, count(*) AS flight_count,
  count(*) FILTER (WHERE cancelled_flg = 1) AS cancel_count,
  count(*) FILTER (WHERE cancelled_flg = 1) / count(*) AS cancel_rate,
  CASE WHEN count(*) FILTER (WHERE cancelled_flg = 1) > 0
       THEN count(*) FILTER (WHERE cancelled_flg = 1 AND cancellation_code = 'A') / count(*) FILTER (WHERE cancelled_flg = 1) END AS carrier_share,
  CASE WHEN count(*) FILTER (WHERE cancelled_flg = 1) > 0
       THEN count(*) FILTER (WHERE cancelled_flg = 1 AND cancellation_code = 'B') / count(*) FILTER (WHERE cancelled_flg = 1) END AS weather_share
FROM fact GROUP BY carrier_code, origin_code
