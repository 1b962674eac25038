-- kWh per cubic metre per pump-day and for its ward-day, 4 places.
WITH p AS (
  SELECT date, village_ward, pump_id,
         SUM(CAST(round(CASE WHEN isnan(liters_pumped) THEN NULL ELSE liters_pumped END * 100) AS BIGINT)) AS l,
         SUM(CAST(round(CASE WHEN isnan(power_kwh) THEN NULL ELSE power_kwh END * 10000) AS BIGINT)) AS k,
         SUM(CAST(round(liters_pumped * 100) AS BIGINT)) FILTER (WHERE both_read) AS lb,
         SUM(CAST(round(power_kwh * 10000) AS BIGINT)) FILTER (WHERE both_read) AS kb
  FROM (SELECT *, COALESCE(NOT isnan(liters_pumped) AND NOT isnan(power_kwh), false) AS both_read FROM pump_inflow)
  WHERE date IS NOT NULL AND village_ward IS NOT NULL AND pump_id IS NOT NULL
  GROUP BY ALL
),
w AS (SELECT date, village_ward, SUM(lb) AS wl, SUM(kb) AS wk FROM p GROUP BY ALL)
SELECT p.date, p.village_ward, p.pump_id, p.l / 100.0 AS liters_pumped, p.k / 10000.0 AS power_kwh,
       CASE WHEN p.lb > 0 THEN sign(p.kb) * ((2 * abs(p.kb) * 100000 + p.lb) // (2 * p.lb)) / 10000.0 END AS kwh_per_m3,
       CASE WHEN w.wl > 0 THEN sign(w.wk) * ((2 * abs(w.wk) * 100000 + w.wl) // (2 * w.wl)) / 10000.0 END
         AS ward_kwh_per_m3
FROM p JOIN w ON p.date = w.date AND p.village_ward = w.village_ward
