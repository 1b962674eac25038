-- Ward-hours with several pump rows.
WITH p AS (
  SELECT date, hour, village_ward, pump_id, CASE WHEN isnan(liters_pumped) THEN NULL ELSE liters_pumped END AS v
  FROM pump_inflow WHERE date IS NOT NULL AND hour IS NOT NULL AND village_ward IS NOT NULL
),
vc AS (SELECT date, hour, village_ward, v, COUNT(*) AS c FROM p GROUP BY ALL),
g AS (
  SELECT date, hour, village_ward, COUNT(*) AS pump_rows, COUNT(DISTINCT pump_id) AS distinct_pumps
  FROM p GROUP BY ALL HAVING COUNT(*) >= 2
),
eq AS (SELECT date, hour, village_ward, SUM(c) FILTER (WHERE v IS NOT NULL AND c >= 2) AS e FROM vc GROUP BY ALL),
m AS (SELECT date, hour, village_ward, COUNT(*) AS n FROM household_consumption GROUP BY ALL)
SELECT g.date, g.hour, g.village_ward, CAST(g.pump_rows AS BIGINT) AS pump_rows,
       CAST(g.distinct_pumps AS BIGINT) AS distinct_pumps, CAST(COALESCE(eq.e, 0) AS BIGINT) AS equal_volume_rows,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS meter_rows
FROM g
JOIN eq ON g.date = eq.date AND g.hour = eq.hour AND g.village_ward = eq.village_ward
LEFT JOIN m ON g.date = m.date AND g.hour = m.hour AND g.village_ward = m.village_ward
