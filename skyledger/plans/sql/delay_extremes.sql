-- needs: fact
-- Smallest and largest delays of completed flights per origin.
SELECT origin_code AS airport_code, min(dep_delay_min) AS min_dep_delay, max(dep_delay_min) AS max_dep_delay,
  min(arr_delay_min) AS min_arr_delay, max(arr_delay_min) AS max_arr_delay
FROM fact WHERE cancelled_flg = 0 GROUP BY 1
