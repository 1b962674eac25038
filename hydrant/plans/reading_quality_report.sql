-- Dirty meter readings counted per ward.
WITH base AS (
  SELECT village_ward, CAST(COUNT(*) AS BIGINT) AS rows,
         CAST(COUNT(*) FILTER (WHERE liters_consumed IS NULL) AS BIGINT) AS null_liters,
         CAST(COUNT(*) FILTER (WHERE isnan(liters_consumed)) AS BIGINT) AS nan_liters,
         CAST(COUNT(*) FILTER (WHERE liters_consumed < 0 AND NOT isnan(liters_consumed)) AS BIGINT) AS negative_liters,
         CAST(COUNT(*) FILTER (WHERE hour IS NULL OR hour NOT BETWEEN 0 AND 23) AS BIGINT) AS bad_hour
  FROM household_consumption GROUP BY village_ward
),
d AS (SELECT village_ward, COUNT(*) AS n FROM (SELECT DISTINCT * FROM household_consumption) AS x GROUP BY village_ward),
g AS (
  SELECT village_ward, date, hour, meter_id,
         COUNT(DISTINCT liters_consumed) + MAX(CASE WHEN liters_consumed IS NULL THEN 1 ELSE 0 END) AS vals
  FROM household_consumption
  WHERE date IS NOT NULL AND hour IS NOT NULL AND meter_id IS NOT NULL
  GROUP BY ALL
),
cf AS (SELECT village_ward, COUNT(*) AS n FROM g WHERE vals >= 2 GROUP BY village_ward)
SELECT base.village_ward, rows, null_liters, nan_liters, negative_liters, bad_hour,
       CAST(rows - d.n AS BIGINT) AS extra_copies, CAST(COALESCE(cf.n, 0) AS BIGINT) AS conflicting_meter_hours
FROM base
JOIN d ON base.village_ward IS NOT DISTINCT FROM d.village_ward
LEFT JOIN cf ON base.village_ward IS NOT DISTINCT FROM cf.village_ward
