-- Pump rows whose recorded energy disagrees with litres times 0.0008 kWh.
WITH e AS (
  SELECT *, CAST(round(CASE WHEN isnan(liters_pumped) THEN NULL ELSE liters_pumped END * 100) AS BIGINT) AS u
  FROM pump_inflow
),
x AS (SELECT *, sign(u) * ((2 * abs(u) * 8 + 100) // 200) / 10000.0 AS expected_kwh FROM e)
SELECT date, hour, village_ward, pump_id, liters_pumped, power_kwh, expected_kwh FROM x
WHERE expected_kwh IS NOT NULL AND (power_kwh IS NULL OR abs(power_kwh - expected_kwh) > 0.00005)
