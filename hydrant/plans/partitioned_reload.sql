-- The meter readings, unchanged, in their column order.
SELECT * FROM household_consumption
