-- Stored flags per type and over all rows, with mean severity.
SELECT anomaly_type, CAST(COUNT(*) AS BIGINT) AS flag_count,
       AVG(CASE WHEN isnan(severity) THEN NULL ELSE severity END) AS avg_severity
FROM anomaly_flags GROUP BY anomaly_type
UNION ALL
SELECT 'ALL', CAST(COUNT(*) AS BIGINT), AVG(CASE WHEN isnan(severity) THEN NULL ELSE severity END)
FROM anomaly_flags
