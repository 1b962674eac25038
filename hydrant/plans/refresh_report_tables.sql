-- Row counts of the four report relations.
SELECT 'v_water_balance' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {{water_balance}} AS a
UNION ALL SELECT 'v_midnight_flow', CAST(COUNT(*) AS BIGINT) FROM {{midnight_flow}} AS b
UNION ALL SELECT 'v_peak_demand', CAST(COUNT(*) AS BIGINT) FROM {{peak_demand}} AS c
UNION ALL SELECT 'v_waste_index', CAST(COUNT(*) AS BIGINT) FROM {{waste_index}} AS d
