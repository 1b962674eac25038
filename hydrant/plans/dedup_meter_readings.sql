-- Distinct meter readings over all six columns.
SELECT DISTINCT * FROM household_consumption
