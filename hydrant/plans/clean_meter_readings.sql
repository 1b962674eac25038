-- One row per date, hour and meter with a usable reading: hour 24 is hour 0 of the next day,
-- the largest value counts, and the first ward and household name in code point order.
WITH u AS (
  SELECT CASE WHEN hour = 24 THEN CAST(date + INTERVAL 1 DAY AS DATE) ELSE date END AS date,
         CASE WHEN hour = 24 THEN 0 ELSE hour END AS hour, meter_id,
         trim(village_ward) AS w, nullif(trim(household_id), '') AS household_id, liters_consumed
  FROM household_consumption
  WHERE date IS NOT NULL AND meter_id IS NOT NULL AND hour BETWEEN 0 AND 24
    AND isfinite(liters_consumed) AND liters_consumed >= 0 AND liters_consumed <> 99999.99
)
SELECT date, CAST(hour AS BIGINT) AS hour,
       MIN(nullif(CASE WHEN lower(substr(w, 1, 5)) IN ('ward_', 'ward ')
                       THEN 'Ward_' || upper(substr(w, 6, 1)) || lower(substr(w, 7)) ELSE w END, '')) AS village_ward,
       meter_id, MIN(household_id) AS household_id, MAX(liters_consumed) AS liters_consumed,
       CAST(COUNT(DISTINCT liters_consumed) AS BIGINT) AS distinct_values
FROM u GROUP BY date, hour, meter_id
