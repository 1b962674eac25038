-- The balance rows of 15 March 2025.
SELECT * FROM {{water_balance}} AS wb WHERE date = DATE '2025-03-15'
