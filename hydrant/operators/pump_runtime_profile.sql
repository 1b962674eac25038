-- Per pump and hour of day: days with a reading, days whose readings are all zero, and their share.
WITH d AS (
  SELECT pump_id, hour, date,
         COUNT(CASE WHEN isnan(liters_pumped) THEN NULL ELSE liters_pumped END) AS vals,
         COUNT(*) FILTER (WHERE liters_pumped = 0) AS zeros
  FROM pump_inflow
  WHERE date IS NOT NULL AND pump_id IS NOT NULL AND hour BETWEEN 0 AND 23
  GROUP BY ALL
),
p AS (
  SELECT pump_id, hour, COUNT(*) AS days, COUNT(*) FILTER (WHERE zeros = vals) AS zero_days
  FROM d WHERE vals > 0 GROUP BY ALL
)
SELECT pump_id, hour, CAST(days AS BIGINT) AS days, CAST(zero_days AS BIGINT) AS zero_days,
       ((2 * zero_days * 10000 + days) // (2 * days)) / 100.0 AS zero_share_pct
FROM p
