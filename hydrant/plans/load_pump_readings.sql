-- Valid landed pump lines as typed readings.
SELECT date, hour, village_ward, pump_id, liters_pumped, power_kwh
FROM {{checked_pump_lines}} AS c WHERE reason IS NULL
