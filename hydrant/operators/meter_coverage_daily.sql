-- Meters with a usable reading per ward-day against the meters known for the ward.
WITH m AS (
  SELECT village_ward, date, meter_id,
         MAX(CASE WHEN liters_consumed IS NOT NULL AND NOT isnan(liters_consumed) THEN 1 ELSE 0 END) AS usable
  FROM household_consumption
  WHERE date IS NOT NULL AND village_ward IS NOT NULL AND meter_id IS NOT NULL
  GROUP BY ALL
),
d AS (SELECT village_ward, date, SUM(usable) AS r FROM m GROUP BY ALL),
k AS (SELECT village_ward, COUNT(DISTINCT meter_id) AS n FROM m GROUP BY ALL)
SELECT a.date, k.village_ward, CAST(COALESCE(d.r, 0) AS BIGINT) AS meters_reporting, CAST(k.n AS BIGINT) AS meters_known,
       ((2 * COALESCE(d.r, 0) * 10000 + k.n) // (2 * k.n)) / 100.0 AS coverage_pct
FROM k CROSS JOIN (SELECT DISTINCT date FROM m) AS a
LEFT JOIN d ON d.village_ward = k.village_ward AND d.date = a.date
