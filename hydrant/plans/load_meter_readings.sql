-- Valid landed meter lines as typed readings.
SELECT date, hour, village_ward, meter_id, household_id, liters_consumed
FROM {{checked_meter_lines}} AS c WHERE reason IS NULL
