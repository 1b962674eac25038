-- Row count of each stored ledger table.
SELECT 'household_consumption' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM household_consumption
UNION ALL SELECT 'pump_inflow', CAST(COUNT(*) AS BIGINT) FROM pump_inflow
UNION ALL SELECT 'anomaly_flags', CAST(COUNT(*) AS BIGINT) FROM anomaly_flags
