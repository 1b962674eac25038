-- Meter readings after the merge: the latest valid line per (date, hour, meter_id) replaces
-- every stored row of that key.
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, hour, meter_id
                                 ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
    FROM {{checked_meter_lines}} AS c WHERE reason IS NULL
  ) AS x WHERE rn = 1
)
SELECT h.* FROM household_consumption h
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.date = h.date AND f.hour = h.hour AND f.meter_id = h.meter_id)
UNION ALL
SELECT date, hour, village_ward, meter_id, household_id, liters_consumed FROM f
