-- Pump readings after the merge: the latest valid line per (date, hour, pump_id) replaces
-- every stored row of that key.
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, hour, pump_id
                                 ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
    FROM {{checked_pump_lines}} AS c WHERE reason IS NULL
  ) AS x WHERE rn = 1
)
SELECT p.* FROM pump_inflow p
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.date = p.date AND f.hour = p.hour AND f.pump_id = p.pump_id)
UNION ALL
SELECT date, hour, village_ward, pump_id, liters_pumped, power_kwh FROM f
