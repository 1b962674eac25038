-- The anomaly flags, unchanged.
SELECT * FROM anomaly_flags
