-- Per ward-hour and pumped volume: k pump rows of equal volume, S the hour's metered
-- sum; consumed = k * S and loss = pumped - consumed, in exact centilitres.
WITH p AS (
  SELECT date, hour, village_ward,
         CASE WHEN isnan(liters_pumped) THEN NULL ELSE liters_pumped END AS liters_pumped
  FROM pump_inflow
),
g AS (SELECT date, hour, village_ward, liters_pumped, COUNT(*) AS k FROM p GROUP BY ALL),
s AS (
  SELECT date, hour, village_ward,
         SUM(CAST(round(CASE WHEN isnan(liters_consumed) THEN NULL ELSE liters_consumed END * 100) AS BIGINT)) AS su
  FROM household_consumption GROUP BY ALL
)
SELECT g.date, g.hour, g.village_ward, g.liters_pumped,
       CAST(g.k * s.su AS DOUBLE) / 100 AS total_consumed,
       CAST(CAST(round(g.liters_pumped * 100) AS BIGINT) - g.k * s.su AS DOUBLE) / 100 AS loss
FROM g LEFT JOIN s ON g.date = s.date AND g.hour = s.hour AND g.village_ward = s.village_ward
