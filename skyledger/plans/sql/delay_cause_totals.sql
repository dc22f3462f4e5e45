-- needs: fact
-- Delay minutes by cause for completed flights per origin.
SELECT origin_code AS airport_code, count(*) AS flight_count,
  count(*) FILTER (WHERE carrier_delay_min IS NOT NULL OR weather_delay_min IS NOT NULL OR nas_delay_min IS NOT NULL
                   OR security_delay_min IS NOT NULL OR late_aircraft_delay_min IS NOT NULL) AS delayed_count,
  CAST(sum(carrier_delay_min) AS BIGINT) AS carrier_min, CAST(sum(weather_delay_min) AS BIGINT) AS weather_min,
  CAST(sum(nas_delay_min) AS BIGINT) AS nas_min, CAST(sum(security_delay_min) AS BIGINT) AS security_min,
  CAST(sum(late_aircraft_delay_min) AS BIGINT) AS late_aircraft_min
FROM fact WHERE cancelled_flg = 0 GROUP BY 1
