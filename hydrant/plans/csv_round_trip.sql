-- The meter readings, unchanged.
SELECT * FROM household_consumption
