-- Ward-hours of the full hourly grid with no pump row.
WITH span AS (SELECT MIN(date) AS lo, MAX(date) AS hi FROM pump_inflow),
w AS (SELECT DISTINCT village_ward FROM pump_inflow WHERE village_ward IS NOT NULL),
grid AS (
  SELECT CAST(d AS DATE) AS date, CAST(h AS BIGINT) AS hour, w.village_ward
  FROM span, w, range(span.lo, span.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d), range(0, 24) hh(h)
)
SELECT g.date, g.hour, g.village_ward FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM pump_inflow p WHERE p.date = g.date AND p.hour = g.hour AND p.village_ward = g.village_ward)
