-- Today's mean daily volume of each ward, shared out over the hours as its households draw water.
WITH p0 AS (SELECT DISTINCT * FROM pump_inflow),
p1 AS (
  SELECT date, hour, CAST(round(liters_pumped * 100) AS BIGINT) AS u, trim(village_ward) AS w
  FROM p0 WHERE date IS NOT NULL AND hour BETWEEN 0 AND 23 AND isfinite(liters_pumped) AND liters_pumped >= 0
),
p AS (
  SELECT date, hour, u, CASE WHEN lower(substr(w, 1, 5)) IN ('ward_', 'ward ')
                             THEN 'Ward_' || upper(substr(w, 6, 1)) || lower(substr(w, 7)) ELSE w END AS village_ward
  FROM p1 WHERE w <> ''
),
v AS (SELECT village_ward, COUNT(DISTINCT date) AS days, SUM(u) AS u FROM p GROUP BY village_ward),
g AS (SELECT v.*, CAST(t.h AS BIGINT) AS hour FROM v, range(0, 24) AS t(h)),
ph AS (SELECT village_ward, hour, SUM(u) AS u FROM p GROUP BY village_ward, hour),
d AS (
  SELECT village_ward, hour, SUM(CAST(round(liters_consumed * 100) AS BIGINT)) AS u
  FROM {{clean_meter_readings}} AS r WHERE village_ward IS NOT NULL GROUP BY village_ward, hour
),
da AS (SELECT village_ward, SUM(u) AS u FROM d GROUP BY village_ward)
SELECT g.village_ward, g.hour, CAST(coalesce(ph.u, 0) AS DOUBLE) / (g.days * 100) AS usual_pumped,
       CASE WHEN da.u > 0 THEN CAST(coalesce(d.u, 0) AS DOUBLE) / da.u END AS demand_share,
       CASE WHEN da.u > 0 THEN CAST(coalesce(d.u, 0) AS DOUBLE) / da.u * CAST(g.u AS DOUBLE) / (g.days * 100) END
         AS planned_liters
FROM g LEFT JOIN ph ON ph.village_ward = g.village_ward AND ph.hour = g.hour
LEFT JOIN d ON d.village_ward = g.village_ward AND d.hour = g.hour
LEFT JOIN da ON da.village_ward = g.village_ward
