-- Hours of each ward ranked by the mean litres per reading over all days; the rank
-- uses the unrounded mean, the shown mean is rounded half away from zero.
WITH a AS (
  SELECT hour, village_ward,
         SUM(CAST(round(CASE WHEN isnan(liters_consumed) THEN NULL ELSE liters_consumed END * 100) AS BIGINT)) AS su,
         COUNT(CASE WHEN isnan(liters_consumed) THEN NULL ELSE liters_consumed END) AS n
  FROM household_consumption
  GROUP BY hour, village_ward
)
SELECT hour, village_ward,
       CASE WHEN n = 0 THEN NULL ELSE sign(su) * ((2 * abs(su) + n) // (2 * n)) / 100.0 END AS avg_consumption,
       CAST(rank() OVER (PARTITION BY village_ward
                         ORDER BY CASE WHEN n = 0 THEN NULL ELSE CAST(su AS DOUBLE) / n END DESC NULLS LAST) AS BIGINT)
         AS demand_rank
FROM a
